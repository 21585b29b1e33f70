-- DuckDB: the shapes of the four order tables.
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
)
SELECT 'orders' AS table_name, count(DISTINCT (order_date, order_id, user_id)) AS row_count, 4 AS col_count FROM carts
UNION ALL
SELECT 'items', count(DISTINCT (item_sku, item_name, item_category_l1, item_category_l2, item_category_l3, item_price)),
       6
FROM transactions
UNION ALL
SELECT 'orders_items', count(DISTINCT (order_date, order_id, user_id, item_sku)), 4 FROM carts
UNION ALL
SELECT 'orders_items_all', count(*), 9 FROM order_lines
