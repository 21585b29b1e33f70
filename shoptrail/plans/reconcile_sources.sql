-- DuckDB: both warehouses' orders side by side.
WITH site AS (
    SELECT visitId AS order_id, fullVisitorId AS user_id, count(*) AS n, sum(product.productPrice) AS revenue
    FROM web_sessions, unnest(hits) AS h(hit), unnest(if(len(hit.product) > 0, hit.product, [NULL])) AS p(product)
    WHERE hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart'
    GROUP BY ALL
), feed AS (
    SELECT visit_id AS order_id, visitor_id AS user_id, count(*) AS n, sum(transaction_revenue_currency) AS revenue
    FROM transactions WHERE event_action = 'Add to Cart'
    GROUP BY ALL
)
SELECT order_id, user_id, coalesce(site.n, 0) AS event_rows, coalesce(feed.n, 0) AS order_rows,
       coalesce(site.revenue, 0)::BIGINT AS event_revenue, coalesce(feed.revenue, 0)::BIGINT AS order_revenue,
       CASE WHEN feed.n IS NULL THEN 'events_only' WHEN site.n IS NULL THEN 'orders_only'
            WHEN site.n = feed.n AND event_revenue = order_revenue THEN 'equal' ELSE 'different' END AS status
FROM site FULL JOIN feed USING (order_id, user_id)
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
