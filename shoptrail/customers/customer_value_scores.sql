-- DuckDB: recency, frequency and revenue scores, by ranking all buyers.
WITH buyers AS (
    SELECT fullVisitorId AS user_id, max(make_timestamp(visitStartTime * 1000000))::DATE AS last_order_date,
           count(DISTINCT visitId) AS orders, coalesce(sum(product.productPrice), 0)::BIGINT AS revenue
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart'
      AND user_id IS NOT NULL AND visitId IS NOT NULL AND visitStartTime IS NOT NULL
    GROUP BY ALL
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
