-- DuckDB: viewers of each SKU who went on to purchase it.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND user_id IS NOT NULL AND item_sku IS NOT NULL AND visitStartTime IS NOT NULL
), outcomes AS (
    SELECT item_sku,
           EXISTS (FROM activity AS a WHERE is_purchase AND a.user_id = v.user_id AND a.item_sku = v.item_sku
                   AND t >= since)
               AS bought
    FROM (SELECT user_id, item_sku, min(t) AS since FROM activity WHERE is_view GROUP BY ALL) AS v
)
SELECT item_sku, count(*) AS viewers, count(*) FILTER (bought) AS converters, converters / viewers AS conversion_rate
FROM outcomes
GROUP BY 1
