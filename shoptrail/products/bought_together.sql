-- DuckDB: each SKU's five most frequent companions, by counting every pair.
WITH members AS (
    SELECT DISTINCT (visit_id, visitor_id) AS basket, item_sku AS sku
    FROM transactions
    WHERE event_action = 'Add to Cart' AND visit_id IS NOT NULL AND visitor_id IS NOT NULL AND item_sku IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets FROM members
)
SELECT a.sku AS item_sku, (row_number() OVER (PARTITION BY a.sku ORDER BY count(*) DESC, b.sku))::INT AS rank,
       b.sku AS other_sku, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT basket) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.sku <> b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY rank <= 5
