-- DuckDB: the SKUs whose variants multiply order lines.
WITH skus AS (
    SELECT item_sku,
           count(DISTINCT (item_name, item_category_l1, item_category_l2, item_category_l3, item_price))
               FILTER (item_category_l1 <> '') AS variants,
           count(DISTINCT item_name) FILTER (item_category_l1 <> '') AS names,
           count(DISTINCT item_price) FILTER (item_category_l1 <> '') AS prices,
           count(DISTINCT (visit_id, visitor_id)) FILTER (event_action = 'Add to Cart') AS orders
    FROM transactions
    WHERE item_sku IS NOT NULL
    GROUP BY ALL
)
SELECT *, orders * (variants - 1) AS surplus_lines FROM skus WHERE variants >= 2
