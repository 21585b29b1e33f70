-- DuckDB: the shape and logical size of each raw table, spelled out field by field.
WITH tables(table_name, row_count, col_count, size) AS (
    SELECT 'web_sessions', count(*), 8,
           sum(strlen(concat(fullVisitorId, trafficSource.source, trafficSource.medium, geoNetwork.country,
                             device.deviceCategory)))
           + 8 * (count(visitId) + count(visitStartTime)) + 4 * count(shard_date)
           + (SELECT coalesce(sum(strlen(concat(hit.type, hit.eventInfo.eventCategory, hit.eventInfo.eventAction,
                                  hit.eventInfo.eventLabel, hit.transaction.transactionId, hit.page.pagePath))), 0)
                     + 8 * count(hit.transaction.transactionRevenue)
              FROM web_sessions, unnest(hits) AS h(hit))
           + (SELECT coalesce(sum(strlen(concat(product.productSKU, product.v2ProductName, product.v2ProductCategory))),
                              0)
                     + 8 * (count(product.productPrice) + count(product.productQuantity))
              FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product))
    FROM web_sessions
    UNION ALL
    SELECT 'transactions', count(*), 21,
           sum(strlen(concat(event_timestamp_utc, event_category, event_action, event_label, item_sku, item_name,
                             item_category, item_category_l1, item_category_l2, item_category_l3, visitor_id,
                             traffic_source, traffic_medium, transaction_id, user_country, device_category)))
           + 8 * (count(item_price) + count(item_quantity) + count(visit_id) + count(transaction_revenue_currency)
                  + count(loaded_at))
    FROM transactions
    UNION ALL
    SELECT 'order_details', count(*), 11,
           sum(strlen(concat(Product_ID, Quantity, Paid_At, Note, Legacy_Code))) + 16 * count(Customer_ID)
           + 8 * (count(Line_ID) + count(Order_ID) + count(Total_Amount) + count(Updated_At) + count(Tax_Rate))
    FROM order_details
    UNION ALL
    SELECT 'import_logs', count(*), 7, sum(strlen(concat(source, query))) + 28 * count(*) + 8 * count(data_mb)
    FROM import_logs
    UNION ALL
    SELECT 'join_logs', count(*), 10,
           sum(strlen(concat(array_to_string(join_columns || output_columns, '')))) + 52 * count(*)
    FROM join_logs
)
SELECT table_name, row_count, col_count, coalesce(size, 0)::BIGINT AS payload_bytes,
       payload_bytes / 1048576 AS payload_mb
FROM tables
