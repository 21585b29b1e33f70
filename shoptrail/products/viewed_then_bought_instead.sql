-- DuckDB: what visits purchased instead of each SKU, by counting every pair.
WITH bought AS (
    SELECT DISTINCT visit_id, visitor_id, item_sku FROM transactions WHERE event_action = 'Add to Cart'
), passed_over AS (
    SELECT visit_id, visitor_id, item_sku FROM transactions WHERE event_action IN ('Quickview Click', 'Product Click')
    EXCEPT FROM bought
)
SELECT v.item_sku AS viewed_sku,
       (row_number() OVER (PARTITION BY v.item_sku ORDER BY count(*) DESC, b.item_sku))::INT AS rank,
       b.item_sku AS bought_sku, count(*) AS visits
FROM passed_over AS v JOIN bought AS b USING (visit_id, visitor_id)
WHERE v.item_sku IS NOT NULL AND b.item_sku IS NOT NULL
GROUP BY v.item_sku, b.item_sku
QUALIFY rank <= 3
