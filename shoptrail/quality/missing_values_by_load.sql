-- DuckDB: null and empty values per load and column of the feed.
SELECT loaded_at, column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(*) FILTER (value = '') AS empty_count
FROM (SELECT loaded_at, COLUMNS(* EXCLUDE loaded_at)::VARCHAR FROM transactions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
GROUP BY ALL
