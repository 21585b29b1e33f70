-- DuckDB: the flat event table.
SELECT make_timestamp(visitStartTime * 1000000) AS event_timestamp_utc,
       hit.eventInfo.eventCategory AS event_category, hit.eventInfo.eventAction AS event_action,
       hit.eventInfo.eventLabel AS event_label, product.productSKU AS item_sku, product.v2ProductName AS item_name,
       product.v2ProductCategory AS item_category, string_split(item_category, '/')[1] AS item_category_l1,
       string_split(item_category, '/')[2] AS item_category_l2, string_split(item_category, '/')[3] AS item_category_l3,
       product.productPrice AS item_price, product.productQuantity AS item_quantity,
       fullVisitorId AS visitor_id, visitId AS visit_id,
       trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
       hit.transaction.transactionId AS transaction_id,
       if(event_action = 'Add to Cart', item_price, hit.transaction.transactionRevenue) AS transaction_revenue_currency,
       geoNetwork.country AS user_country, device.deviceCategory AS device_category
FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
WHERE hit.type = 'EVENT'
