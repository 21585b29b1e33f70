-- DuckDB: per load, the rows that an earlier load had already delivered.
WITH feed AS (
    SELECT loaded_at, struct_pack(*COLUMNS(* EXCLUDE loaded_at)) AS content FROM transactions
)
SELECT loaded_at, count(*) AS rows_loaded, count(*) FILTER (loaded_at > first_load) AS rows_removed,
       count(*) FILTER (loaded_at = first_load) AS rows_kept
FROM (SELECT loaded_at, min(loaded_at) OVER (PARTITION BY content) AS first_load FROM feed)
GROUP BY ALL
