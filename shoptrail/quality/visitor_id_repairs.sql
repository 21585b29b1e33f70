-- DuckDB: the feed's short visitor ids that are a session's id only once padded with zeros.
SELECT lpad(visitor_id, 19, '0') AS user_id, visitor_id AS delivered_as, count(*) AS row_count,
       coalesce(sum(transaction_revenue_currency) FILTER (event_action = 'Add to Cart'), 0)::BIGINT AS revenue
FROM transactions
WHERE regexp_full_match(visitor_id, '[0-9]{1,18}') AND user_id IN (SELECT fullVisitorId FROM web_sessions)
  AND NOT EXISTS (FROM web_sessions WHERE fullVisitorId = visitor_id)
GROUP BY ALL
