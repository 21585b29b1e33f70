-- DuckDB: each change of a SKU's daily price, against the purchases of the four weeks around it.
WITH events AS (
    SELECT product.productSKU AS sku, make_timestamp(visitStartTime * 1000000)::DATE AS day,
           product.productPrice AS price, hit.eventInfo.eventAction = 'Add to Cart' AS bought
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND sku IS NOT NULL AND day IS NOT NULL
), prices AS (
    SELECT sku, day, price FROM events WHERE price IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY sku, day ORDER BY count(*) DESC, price) = 1
), changes AS (
    SELECT sku AS item_sku, day AS change_date, lag(price) OVER (PARTITION BY sku ORDER BY day) AS old_price,
           price AS new_price
    FROM prices
    QUALIFY old_price <> new_price
)
SELECT changes.*, count(*) FILTER (sku = item_sku AND day < change_date) AS purchases_before,
       count(*) FILTER (sku = item_sku AND day >= change_date) AS purchases_after,
       purchases_after / nullif(purchases_before, 0)
       / (nullif(count(*) FILTER (sku <> item_sku AND day >= change_date), 0)
          / nullif(count(*) FILTER (sku <> item_sku AND day < change_date), 0)) AS lift
FROM changes LEFT JOIN (FROM events WHERE bought) ON day BETWEEN change_date - 14 AND change_date + 13
GROUP BY 1, 2, 3, 4
