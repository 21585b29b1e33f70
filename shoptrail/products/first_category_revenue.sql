-- DuckDB: visits, orders and revenue shared among each visit's earliest rows.
WITH candidates AS (
    SELECT visit_id, visitor_id, item_category_l2,
           TRY_CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]) AS t
    FROM transactions
    WHERE item_category_l1 <> '' AND t IS NOT NULL AND visit_id IS NOT NULL AND visitor_id IS NOT NULL
    QUALIFY t = min(t) OVER (PARTITION BY visit_id, visitor_id)
), carts AS (
    SELECT visit_id, visitor_id, sum(coalesce(transaction_revenue_currency, 0)) AS amount
    FROM transactions WHERE event_action = 'Add to Cart' GROUP BY ALL
)
SELECT item_category_l2, sum(weight) AS visits, sum(if(amount IS NULL, 0, weight)) AS orders,
       sum(weight * coalesce(amount, 0)) AS revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY visit_id, visitor_id) AS weight FROM candidates)
LEFT JOIN carts USING (visit_id, visitor_id)
GROUP BY ALL
