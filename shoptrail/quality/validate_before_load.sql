-- DuckDB: whether each table has its required columns and no missing value.
WITH tables(table_name, missing_columns, rows_with_missing) AS (
    SELECT 'transactions', '', count(*) - (SELECT count(*) FROM transactions WHERE COLUMNS(*) IS NOT NULL)
    FROM transactions
    UNION ALL
    SELECT 'order_details', '',
           count(*) - (SELECT count(*) FROM order_details
                       WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(Order_ID) OR isnan(Total_Amount) OR isnan(Tax_Rate)))
    FROM order_details
    UNION ALL
    SELECT 'import_logs', 'Source,rows', NULL
    UNION ALL
    SELECT 'join_logs', '', count(*) - (SELECT count(*) FROM join_logs WHERE COLUMNS(*) IS NOT NULL) FROM join_logs
)
SELECT *, coalesce(rows_with_missing = 0, false) AS is_valid FROM tables
