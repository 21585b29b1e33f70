-- DuckDB: site events priced from the feed, with missing keys matching each other.
WITH site_events AS (
    SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc, hit.eventInfo.eventAction AS event_action,
           hit.eventInfo.eventLabel AS event_label, product.productSKU AS item_sku, fullVisitorId AS user_id,
           visitId AS order_id, trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
           geoNetwork.country AS user_country, device.deviceCategory AS device_category
    FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
    WHERE hit.type = 'EVENT'
)
SELECT order_id::VARCHAR AS order_id, user_id, e.item_sku, event_action, item_price
FROM site_events AS e
JOIN (SELECT DISTINCT visit_id, visitor_id, item_sku, item_price FROM transactions) AS t
  ON order_id IS NOT DISTINCT FROM visit_id AND user_id IS NOT DISTINCT FROM visitor_id
 AND e.item_sku IS NOT DISTINCT FROM t.item_sku
