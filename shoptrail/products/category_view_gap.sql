-- DuckDB: views and purchases per category level.
WITH activity AS (
    SELECT string_split(product.v2ProductCategory, '/') AS pieces,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND product.productSKU IS NOT NULL
)
SELECT level, pieces[level] AS category, count(*) FILTER (is_view) AS views, count(*) FILTER (is_purchase) AS purchases,
       purchases / nullif(views, 0) AS purchases_per_view
FROM activity, unnest([1, 2, 3]) AS levels(level)
WHERE is_view OR is_purchase
GROUP BY 1, 2
