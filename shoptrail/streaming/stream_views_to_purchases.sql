-- DuckDB: views and purchases of one visit and SKU delivered at most seven days apart.
WITH viewed AS (
    SELECT visitId AS visit_id, fullVisitorId AS visitor_id, product.productSKU AS item_sku,
           hit.eventInfo.eventAction AS view_action, trafficSource.source AS source, shard_date
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND view_action IN ('Quickview Click', 'Product Click')
)
SELECT visit_id AS order_id, visitor_id AS user_id, item_sku, view_action, source AS traffic_source, shard_date,
       item_price, loaded_at
FROM viewed JOIN transactions USING (visit_id, visitor_id, item_sku)
WHERE event_action = 'Add to Cart' AND abs(epoch_us(loaded_at) - epoch_us(shard_date)) <= 7 * 86400000000
