-- DuckDB: association rules, by counting every subset of up to four SKUs.
WITH RECURSIVE members AS (
    SELECT DISTINCT (visit_id, visitor_id) AS basket, item_sku AS sku
    FROM transactions
    WHERE event_action = 'Add to Cart' AND visit_id IS NOT NULL AND visitor_id IS NOT NULL AND item_sku IS NOT NULL
), subsets(basket, skus) AS (
    SELECT basket, [sku] FROM members
    UNION ALL
    SELECT basket, list_append(skus, sku) FROM subsets JOIN members USING (basket)
    WHERE sku > skus[-1] AND len(skus) < 4
), frequent AS (
    SELECT skus, count(*) AS n, (SELECT count(DISTINCT basket) FROM members) AS total
    FROM subsets GROUP BY skus HAVING n >= greatest(3, (SELECT ceil(count(DISTINCT basket) / 10000) FROM members))
), rules AS (
    SELECT *, [sku FOR sku IN skus IF sku <> consequent] AS others
    FROM (SELECT *, unnest(skus) AS consequent FROM frequent)
)
SELECT array_to_string(r.others, ',') AS antecedent, consequent, r.n AS baskets, r.n / a.n AS confidence,
       confidence / (c.n / c.total) AS lift
FROM rules AS r JOIN frequent AS a ON a.skus = r.others JOIN frequent AS c ON c.skus = [consequent]
WHERE r.n * 10 >= a.n
