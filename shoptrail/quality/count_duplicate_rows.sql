-- DuckDB: rows minus distinct rows of each raw table, with NaN taken as null.
WITH tables(table_name, row_count, distinct_rows) AS (
    SELECT 'web_sessions', count(*), count(DISTINCT t) FROM web_sessions AS t
    UNION ALL
    SELECT 'transactions', count(*), count(DISTINCT t) FROM transactions AS t
    UNION ALL
    SELECT 'order_details', count(*), count(DISTINCT t)
    FROM (SELECT * REPLACE (if(isnan(Order_ID), NULL, Order_ID) AS Order_ID,
                            if(isnan(Total_Amount), NULL, Total_Amount) AS Total_Amount,
                            if(isnan(Tax_Rate), NULL, Tax_Rate) AS Tax_Rate) FROM order_details) AS t
    UNION ALL
    SELECT 'import_logs', count(*), count(DISTINCT t)
    FROM (SELECT * REPLACE (if(isnan(data_mb), NULL, data_mb) AS data_mb,
                            if(isnan(time_sec), NULL, time_sec) AS time_sec) FROM import_logs) AS t
    UNION ALL
    SELECT 'join_logs', count(*), count(DISTINCT t) FROM join_logs AS t
)
SELECT table_name, row_count, row_count - distinct_rows AS duplicated_rows FROM tables
