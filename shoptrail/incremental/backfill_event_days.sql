-- DuckDB: events per day, where only May 2023 has its late sessions.
SELECT make_timestamp(visitStartTime * 1000000)::DATE AS event_date, count(*) AS event_rows,
       count(*) FILTER (hit.eventInfo.eventAction = 'Add to Cart') AS cart_rows
FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
WHERE hit.type = 'EVENT'
  AND (event_date IS NULL OR shard_date <= event_date OR event_date BETWEEN '2023-05-01' AND '2023-05-31')
GROUP BY ALL
