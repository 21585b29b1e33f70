-- DuckDB: both logs stacked by column name.
SELECT 'import' AS log_name, timestamp, source, query, row_count, col_count,
       if(isnan(data_mb), NULL, data_mb) AS data_mb, time_sec
FROM import_logs
UNION ALL BY NAME
SELECT 'join' AS log_name, * FROM join_logs
