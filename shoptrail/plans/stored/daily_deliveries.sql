-- How many rows each source delivered per day. A gap on one side shows a missed shard or load.
SELECT delivered_on, sum(sessions) AS sessions, sum(feed_rows) AS feed_rows
FROM (
    SELECT shard_date AS delivered_on, 1 AS sessions, 0 AS feed_rows FROM web_sessions
    UNION ALL
    SELECT CAST(loaded_at AS DATE), 0, 1 FROM transactions
) deliveries
GROUP BY delivered_on;
