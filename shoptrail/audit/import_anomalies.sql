-- DuckDB: reads far off the mean of the same query in the 14 days before.
WITH judged AS (
    SELECT source, query, timestamp, row_count,
           count(*) OVER history AS history_runs, avg(row_count) OVER history AS usual_rows
    FROM import_logs
    WINDOW history AS (PARTITION BY source, query ORDER BY timestamp
                       RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT *, CASE WHEN row_count < usual_rows / 2 THEN 'too_few' WHEN row_count > usual_rows * 2 THEN 'too_many' END
       AS finding
FROM judged
WHERE history_runs >= 3 AND finding IS NOT NULL
