-- DuckDB: each visitor's three most viewed SKUs without a purchase.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND user_id IS NOT NULL AND item_sku IS NOT NULL
), unconverted AS (
    SELECT * FROM activity ANTI JOIN (FROM activity WHERE is_purchase) USING (user_id, item_sku) WHERE is_view
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_sku))::INT AS rank, item_sku,
       count(*) AS views
FROM unconverted
GROUP BY user_id, item_sku
QUALIFY rank <= 3
