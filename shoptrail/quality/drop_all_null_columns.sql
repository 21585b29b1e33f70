-- DuckDB: the values in each column of the order details.
WITH counts AS (
    SELECT count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(Order_ID), NULL, Order_ID) AS Order_ID,
                            if(isnan(Total_Amount), NULL, Total_Amount) AS Total_Amount,
                            if(isnan(Tax_Rate), NULL, Tax_Rate) AS Tax_Rate) FROM order_details)
)
SELECT column_name, (cid + 1)::INT AS position, value_count, value_count > 0 AS kept
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE value_count)
JOIN pragma_table_info('order_details') ON name = column_name
