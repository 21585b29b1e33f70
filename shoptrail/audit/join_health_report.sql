-- DuckDB: empty, inflated and duplicated joins per key set and week.
SELECT coalesce(array_to_string(list_sort(list_distinct(join_columns)), ','), '') AS key_set,
       date_trunc('week', timestamp)::DATE AS week, count(*) AS joins,
       count(*) FILTER (result_rows = 0 AND df1_rows > 0 AND df2_rows > 0) AS empty_joins,
       count(*) FILTER (result_rows > df1_rows AND result_rows > df2_rows) AS inflated_joins,
       sum(duplicated_rows) / nullif(sum(result_rows), 0) AS duplicate_share
FROM join_logs
GROUP BY ALL
