-- DuckDB: the event extract.
SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc, hit.eventInfo.eventAction AS event_action,
       hit.eventInfo.eventLabel AS event_label, product.productSKU AS item_sku, fullVisitorId AS user_id,
       visitId AS order_id, trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
       geoNetwork.country AS user_country, device.deviceCategory AS device_category
FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
WHERE hit.type = 'EVENT'
