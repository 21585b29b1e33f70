-- DuckDB: the winning version of each order line.
SELECT *
FROM (SELECT Line_ID AS line_id, Updated_At AS updated_at, if(isnan(Total_Amount), NULL, Total_Amount) AS total_amount,
             Product_ID AS product_id, Quantity AS quantity FROM order_details)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY updated_at DESC NULLS LAST, total_amount DESC NULLS LAST,
                           product_id DESC NULLS LAST, quantity DESC NULLS LAST) = 1
