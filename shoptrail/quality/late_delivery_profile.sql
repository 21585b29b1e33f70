-- DuckDB: rows by the days from their visit to their delivery.
WITH delays AS (
    SELECT 'web_sessions' AS table_name, shard_date - make_timestamp(visitStartTime * 1000000)::DATE AS days
    FROM web_sessions
    UNION ALL
    SELECT 'transactions',
           loaded_at::DATE - (TRY_CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]))::DATE
    FROM transactions
)
SELECT table_name, days::INT AS delay_days, count(*) AS row_count, share_delivered
FROM (SELECT *, cume_dist() OVER (PARTITION BY table_name ORDER BY days) AS share_delivered
      FROM delays WHERE days IS NOT NULL)
GROUP BY ALL
