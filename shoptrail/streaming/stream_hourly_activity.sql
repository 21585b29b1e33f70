-- DuckDB: views, purchases and revenue per hour and medium.
WITH activity AS (
    SELECT visitStartTime AS t, trafficSource.medium AS traffic_medium, product.productPrice AS price,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND t IS NOT NULL
)
SELECT date_trunc('hour', make_timestamp(t * 1000000)) AS hour_start, traffic_medium,
       count(*) FILTER (is_view) AS views,
       count(*) FILTER (is_purchase) AS purchases, coalesce(sum(price) FILTER (is_purchase), 0)::BIGINT AS revenue
FROM activity
WHERE is_view OR is_purchase
GROUP BY ALL
