-- DuckDB: the rows that each source delivered per day.
SELECT delivered_on, coalesce(sessions, 0) AS sessions, coalesce(feed_rows, 0) AS feed_rows
FROM (SELECT shard_date AS delivered_on, count(*) AS sessions FROM web_sessions GROUP BY ALL)
FULL JOIN (SELECT loaded_at::DATE AS delivered_on, count(*) AS feed_rows FROM transactions GROUP BY ALL)
    USING (delivered_on)
