-- DuckDB: listed products and what became of them, by numbering a session's hits after their latest listing.
WITH hits AS MATERIALIZED (
    SELECT session, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM (SELECT row_number() OVER () AS session, hits FROM web_sessions)
), numbered AS (
    SELECT *, hit.type = 'PAGE' AND len(hit.product) > 0 AND hit.transaction.transactionId IS NULL AS is_listing,
           count(*) FILTER (is_listing) OVER (PARTITION BY session ORDER BY place) AS listing
    FROM hits
), products AS (
    SELECT session, listing, is_listing, if(hit.type = 'EVENT', hit.eventInfo.eventAction, NULL) AS action,
           unnest(hit.product).productSKU AS item_sku, generate_subscripts(hit.product, 1) AS spot
    FROM numbered
), impressions AS (
    SELECT item_sku, spot,
           count(*) FILTER (action IN ('Quickview Click', 'Product Click')) OVER shown > 0 AS was_viewed,
           count(*) FILTER (action = 'Add to Cart') OVER shown > 0 AS was_purchased
    FROM products
    WHERE item_sku IS NOT NULL
    WINDOW shown AS (PARTITION BY session, listing, item_sku)
    QUALIFY is_listing
)
SELECT item_sku, count(*) AS impressions, count(*) FILTER (was_viewed) AS viewed,
       count(*) FILTER (was_purchased) AS purchased, sum(share) AS expected_viewed,
       viewed / nullif(expected_viewed, 0) AS view_index
FROM (SELECT *, avg(was_viewed::INT) OVER (PARTITION BY spot) AS share FROM impressions)
GROUP BY item_sku
