-- DuckDB: the latest and fullest delivery of each session.
SELECT fullVisitorId AS user_id, visitId AS visit_id, make_timestamp(visitStartTime * 1000000) AS visit_start,
       shard_date,
       coalesce(len(hits), 0)::INT AS hit_count
FROM web_sessions
WHERE user_id IS NOT NULL AND visit_id IS NOT NULL AND visit_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, visit_id, visit_start ORDER BY shard_date DESC, hit_count DESC) = 1
