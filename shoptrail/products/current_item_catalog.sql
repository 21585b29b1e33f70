-- DuckDB: each SKU's latest usable name, category and price.
WITH seen AS (
    SELECT product.productSKU AS item_sku, product.v2ProductName AS name, product.v2ProductCategory AS category,
           product.productPrice AS price, make_timestamp(visitStartTime * 1000000) AS t
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND item_sku IS NOT NULL AND t IS NOT NULL
)
SELECT item_sku, first(name ORDER BY t DESC, name DESC) FILTER (name NOT IN ('', '(not set)')) AS item_name,
       first(category ORDER BY t DESC, category DESC) FILTER (category NOT IN ('', '(not set)')) AS item_category,
       first(price ORDER BY t DESC, price DESC) FILTER (price IS NOT NULL) AS item_price,
       min(t) AS first_seen_at, max(t) AS last_seen_at
FROM seen
GROUP BY ALL
