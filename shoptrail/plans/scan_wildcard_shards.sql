-- DuckDB: sessions, hits and late sessions of the shards that each pattern selects.
SELECT pattern, strftime(shard_date, '%Y%m%d') AS shard_suffix, count(*) AS session_rows,
       coalesce(sum(len(hits)), 0)::BIGINT AS hit_count,
       count(*) FILTER (make_timestamp(visitStartTime * 1000000)::DATE < shard_date) AS late_rows
FROM web_sessions
JOIN (VALUES ('sessions_*'), ('sessions_202305*')) AS patterns(pattern)
    ON strftime(shard_date, 'sessions_%Y%m%d') GLOB pattern
GROUP BY ALL
