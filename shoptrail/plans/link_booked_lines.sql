-- DuckDB: each line's current version beside all its sessions, of which the latest is kept.
WITH versions AS (
    SELECT * REPLACE (if(isnan(Total_Amount), NULL, Total_Amount) AS Total_Amount,
                      if(isnan(Order_ID), NULL, Order_ID) AS Order_ID)
    FROM order_details
), lines AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY Line_ID ORDER BY Updated_At DESC, Total_Amount DESC, Product_ID DESC,
                                                             Quantity DESC, Order_ID DESC, Customer_ID DESC) = 1
), sessions AS (
    SELECT *, try_cast(fullVisitorId AS HUGEINT) AS customer,
           flatten([[p.productSKU FOR p IN hit.product] FOR hit IN hits
                    IF hit.type = 'EVENT' AND hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click')]) AS seen
    FROM web_sessions
    WHERE regexp_full_match(fullVisitorId, '[0-9]+')
)
SELECT Line_ID AS line_id, Product_ID AS item_sku, Total_Amount AS total_amount, fullVisitorId AS user_id,
       trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium,
       coalesce(bool_or(list_contains(seen, Product_ID)) OVER (PARTITION BY Line_ID), false) AS viewed
FROM lines LEFT JOIN sessions ON visitId = Order_ID AND customer = Customer_ID::HUGEINT
QUALIFY row_number() OVER (PARTITION BY Line_ID ORDER BY visitStartTime DESC, shard_date DESC, user_id DESC,
                                                         traffic_source DESC, traffic_medium DESC) = 1
