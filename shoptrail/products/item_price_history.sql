-- DuckDB: each SKU's runs of days with one price.
WITH days AS (
    SELECT product.productSKU AS item_sku, make_timestamp(visitStartTime * 1000000)::DATE AS day,
           product.productPrice AS item_price
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND item_sku IS NOT NULL AND day IS NOT NULL AND item_price IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY item_sku, day ORDER BY count(*) DESC, item_price) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_sku ORDER BY day)
              - row_number() OVER (PARTITION BY item_sku, item_price ORDER BY day) AS run
    FROM days
)
SELECT item_sku, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY item_sku ORDER BY min(day)) AS valid_to,
       item_price, count(*) AS days_seen
FROM runs
GROUP BY item_sku, item_price, run
