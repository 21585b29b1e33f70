-- DuckDB: volume, cost and duration per statement and month.
SELECT source, trim(regexp_replace(query, '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS statement,
       date_trunc('month', timestamp)::DATE AS month, count(*) AS runs, sum(row_count)::BIGINT AS total_rows,
       sum(if(isnan(data_mb), NULL, data_mb)) AS total_mb, total_mb / 1000000 * 5 AS cost,
       list(time_sec ORDER BY time_sec)[(19 * count(*) + 19) // 20] AS p95_time_sec
FROM import_logs
GROUP BY 1, 2, 3
