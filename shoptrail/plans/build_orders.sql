-- DuckDB: cart revenue per date, visit and visitor.
WITH carts AS (
    SELECT *, visit_id AS order_id, visitor_id AS user_id,
           (CAST(regexp_replace(event_timestamp_utc, ' [A-Z]+$', '') AS TIMESTAMP)
               - to_hours(MAP {'UTC': 0, 'PDT': -7, 'CEST': 2}[split_part(event_timestamp_utc, ' ', 3)]))::DATE
                   AS order_date
    FROM transactions
    WHERE event_action = 'Add to Cart'
)
SELECT order_date, order_id, user_id, sum(transaction_revenue_currency)::BIGINT AS revenue_sum FROM carts GROUP BY ALL
