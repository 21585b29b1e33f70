-- DuckDB: delays from first view to purchase per medium.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase,
           trafficSource.medium AS medium
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND user_id IS NOT NULL AND item_sku IS NOT NULL AND visitStartTime IS NOT NULL
), first_views AS (
    SELECT user_id, item_sku, t AS since, medium AS traffic_medium FROM activity WHERE is_view
    QUALIFY row_number() OVER (PARTITION BY user_id, item_sku ORDER BY t, medium NULLS LAST) = 1
), delays AS (
    SELECT user_id, item_sku, traffic_medium, min(t - since) AS delay
    FROM first_views JOIN activity USING (user_id, item_sku)
    WHERE is_purchase AND t >= since
    GROUP BY ALL
)
SELECT traffic_medium, count(*) AS conversions, count(*) FILTER (delay > 0) AS delayed,
       (list(delay ORDER BY delay) FILTER (delay > 0))[(delayed + 1) // 2] AS median_seconds,
       (list(delay ORDER BY delay) FILTER (delay > 0))[(9 * delayed + 9) // 10] AS p90_seconds
FROM delays
GROUP BY 1
