-- DuckDB: revenue, orders and buyers with every subtotal.
SELECT grouping(traffic_medium, user_country, device_category)::INT AS total_mask,
       traffic_medium, user_country, device_category, coalesce(sum(transaction_revenue_currency), 0)::BIGINT AS revenue,
       count(DISTINCT (visit_id, visitor_id)) FILTER (visit_id IS NOT NULL AND visitor_id IS NOT NULL) AS orders,
       count(DISTINCT visitor_id) AS buyers
FROM transactions
WHERE event_action = 'Add to Cart'
GROUP BY CUBE (traffic_medium, user_country, device_category)
HAVING count(*) > 0
