-- DuckDB: cart entries with no payment within a week.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t, product.productPrice AS price,
           hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart' AS carted,
           hit.transaction.transactionId IS NOT NULL AS paid
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE user_id IS NOT NULL AND item_sku IS NOT NULL AND t IS NOT NULL
)
SELECT user_id, item_sku, make_timestamp(t * 1000000) AS carted_at, max(price) AS item_price
FROM activity AS c
WHERE carted AND NOT EXISTS (
    FROM activity AS p WHERE p.paid AND p.user_id = c.user_id AND p.item_sku = c.item_sku AND p.t - c.t BETWEEN 0
        AND 604800)
GROUP BY ALL
