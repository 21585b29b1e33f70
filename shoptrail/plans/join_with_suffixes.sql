-- DuckDB: both warehouses' price and category of each purchase.
WITH site_carts AS (
    SELECT visitId AS visit_id, fullVisitorId AS visitor_id, product.productSKU AS item_sku,
           product.productPrice AS item_price_x, product.v2ProductCategory AS item_category_x, shard_date
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart'
)
SELECT visit_id::VARCHAR AS order_id, visitor_id AS user_id, item_sku, item_price_x, item_category_x, shard_date,
       item_price AS item_price_y, item_category AS item_category_y, loaded_at
FROM site_carts JOIN transactions USING (visit_id, visitor_id, item_sku)
WHERE event_action = 'Add to Cart'
