-- DuckDB: the figures of the main join, counted on the join itself.
WITH carts AS (
    SELECT *, visit_id AS order_id, visitor_id AS user_id,
           (CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]))::DATE
                   AS order_date
    FROM transactions
    WHERE event_action = 'Add to Cart'
), order_lines AS (
    SELECT order_date, order_id, user_id, items.*
    FROM (SELECT DISTINCT item_sku, item_name, item_category_l1, item_category_l2, item_category_l3, item_price
          FROM transactions WHERE item_category_l1 <> '') AS items
    LEFT JOIN (SELECT DISTINCT order_date, order_id, user_id, item_sku FROM carts) AS ordered USING (item_sku)
), site_events AS (
    SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc, hit.eventInfo.eventAction AS event_action,
           hit.eventInfo.eventLabel AS event_label, product.productSKU AS item_sku, fullVisitorId AS user_id,
           visitId AS order_id, trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
           geoNetwork.country AS user_country, device.deviceCategory AS device_category
    FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
    WHERE hit.type = 'EVENT'
), joined AS (
    SELECT * FROM site_events JOIN order_lines USING (order_id, user_id, item_sku)
)
SELECT (SELECT count(*) FROM site_events) AS df1_rows, 10 AS df1_cols,
       (SELECT count(*) FROM order_lines) AS df2_rows, 9 AS df2_cols,
       'order_id,user_id,item_sku' AS join_columns, count(*) AS result_rows, 16 AS result_cols,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM joined)) AS duplicated_rows
FROM joined
