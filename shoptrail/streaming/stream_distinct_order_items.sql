-- DuckDB: each ordered item once.
SELECT DISTINCT visit_id AS order_id, visitor_id AS user_id, item_sku FROM transactions
WHERE event_action = 'Add to Cart'
