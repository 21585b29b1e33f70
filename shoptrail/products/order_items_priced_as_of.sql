-- DuckDB: each ordered item with its SKU's price on the latest observed day up to the order date.
WITH days AS (
    SELECT product.productSKU AS item_sku, make_timestamp(visitStartTime * 1000000)::DATE AS day,
           product.productPrice AS item_price
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND item_sku IS NOT NULL AND day IS NOT NULL AND item_price IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item_sku, day ORDER BY count(*) DESC, item_price) = 1
), carts AS (
    SELECT *, visit_id AS order_id, visitor_id AS user_id,
           (CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]))::DATE
                   AS order_date
    FROM transactions
    WHERE event_action = 'Add to Cart'
)
SELECT ordered.*, item_price
FROM (SELECT DISTINCT order_date, order_id, user_id, item_sku FROM carts) AS ordered
ASOF LEFT JOIN days ON days.item_sku = ordered.item_sku AND order_date >= day
