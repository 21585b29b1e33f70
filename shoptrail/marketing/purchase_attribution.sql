-- DuckDB: purchases by the channel of the latest view before them.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase,
           trafficSource.source AS source, trafficSource.medium AS medium, product.productPrice AS price
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND user_id IS NOT NULL AND item_sku IS NOT NULL AND visitStartTime IS NOT NULL
), credited AS (
    SELECT p.item_sku, p.price, v.t IS NOT NULL AS attributed, v.source AS traffic_source, v.medium AS traffic_medium
    FROM (SELECT *, row_number() OVER () AS id FROM activity WHERE is_purchase) AS p
    LEFT JOIN (FROM activity WHERE is_view) AS v ON v.user_id = p.user_id AND v.item_sku = p.item_sku AND v.t <= p.t
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY v.t DESC, v.source DESC NULLS LAST,
                               v.medium DESC NULLS LAST) = 1
)
SELECT item_sku, attributed, traffic_source, traffic_medium, count(*) AS purchases,
       coalesce(sum(price), 0)::BIGINT AS revenue
FROM credited
GROUP BY ALL
