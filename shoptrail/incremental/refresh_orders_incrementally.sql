-- DuckDB: the orders table as a full rebuild gives it.
WITH carts AS (
    SELECT *, visit_id AS order_id, visitor_id AS user_id,
           (TRY_CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]))::DATE
                   AS order_date
    FROM transactions
    WHERE event_action = 'Add to Cart'
)
SELECT order_date, order_id, user_id, sum(transaction_revenue_currency)::BIGINT AS revenue_sum,
       max(loaded_at) AS last_loaded_at
FROM carts
WHERE order_date IS NOT NULL OR event_timestamp_utc IS NULL
GROUP BY ALL
