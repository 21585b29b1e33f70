-- DuckDB: visits, orders and revenue per source and medium.
WITH visits AS (
    SELECT DISTINCT fullVisitorId AS visitor_id, visitId AS visit_id,
           trafficSource.source AS traffic_source, trafficSource.medium AS traffic_medium
    FROM web_sessions, unnest(hits) AS h(hit)
    WHERE hit.type = 'EVENT' AND visitor_id IS NOT NULL AND visit_id IS NOT NULL
), carts AS (
    SELECT visitor_id, visit_id, sum(coalesce(transaction_revenue_currency, 0)) AS amount
    FROM transactions WHERE event_action = 'Add to Cart' GROUP BY ALL
)
SELECT traffic_source, traffic_medium, count(*) AS visits, count(amount) AS visits_with_order,
       coalesce(sum(amount), 0)::BIGINT AS revenue, count(amount) / count(*) AS order_rate
FROM visits LEFT JOIN carts USING (visitor_id, visit_id)
GROUP BY ALL
