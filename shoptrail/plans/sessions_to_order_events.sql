-- DuckDB: site events joined to the order lines modelled from those same events.
WITH flat AS (
    SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc, visitId AS order_id,
           fullVisitorId AS user_id,
           hit.eventInfo.eventAction AS event_action, product.productSKU AS item_sku,
           product.v2ProductName AS item_name,
           string_split(product.v2ProductCategory, '/')[:3] AS levels, product.productPrice AS item_price,
           trafficSource.source AS traffic_source, geoNetwork.country AS user_country,
           device.deviceCategory AS device_category
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT'
), site_events AS (
    SELECT * EXCLUDE (item_price) FROM flat
), order_lines AS (
    SELECT order_id, user_id, item_sku, item_price
    FROM (SELECT DISTINCT event_timestamp_utc::DATE, order_id, user_id, item_sku FROM flat
          WHERE event_action = 'Add to Cart')
    JOIN (SELECT DISTINCT item_sku, item_name, levels, item_price FROM flat WHERE levels[1] <> '') USING (item_sku)
)
SELECT event_timestamp_utc, order_id::VARCHAR AS order_id, user_id, event_action, item_sku, item_price,
       traffic_source, user_country, device_category, if(event_action = 'Add to Cart', 1, 0) AS is_purchase
FROM site_events JOIN order_lines USING (order_id, user_id, item_sku)
