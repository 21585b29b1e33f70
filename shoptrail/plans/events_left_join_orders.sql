-- DuckDB: every site event with its order, if any.
WITH site_events AS (
    SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc, hit.eventInfo.eventAction AS event_action,
           hit.eventInfo.eventLabel AS event_label, product.productSKU AS item_sku, fullVisitorId AS user_id,
           visitId AS order_id, trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
           geoNetwork.country AS user_country, device.deviceCategory AS device_category
    FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
    WHERE hit.type = 'EVENT'
), carts AS (
    SELECT * FROM transactions WHERE event_action = 'Add to Cart'
)
SELECT event_timestamp_utc, order_id, user_id, item_sku, event_action,
       (SELECT sum(coalesce(transaction_revenue_currency, 0))::BIGINT
        FROM carts WHERE visit_id = order_id AND visitor_id = user_id) AS order_revenue,
       EXISTS (FROM carts WHERE visit_id = order_id AND visitor_id = user_id AND item_sku = e.item_sku) AS item_ordered
FROM site_events AS e
