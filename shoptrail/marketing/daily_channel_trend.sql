-- DuckDB: daily revenue per medium against the last seven days.
WITH purchases AS (
    SELECT trafficSource.medium AS medium, make_timestamp(visitStartTime * 1000000)::DATE AS day,
           fullVisitorId AS user_id,
           coalesce(product.productPrice, 0) AS price
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart'
)
SELECT traffic_medium, event_date, sum(if(day = event_date, price, 0))::BIGINT AS revenue,
       sum(if(day > event_date - 7, price, 0))::BIGINT AS revenue_7d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS buyers_7d,
       revenue - sum(if(day = event_date - 7, price, 0))::BIGINT AS change_on_week
FROM (SELECT DISTINCT medium AS traffic_medium, day AS event_date FROM purchases)
JOIN purchases ON medium IS NOT DISTINCT FROM traffic_medium AND day BETWEEN event_date - 7 AND event_date
GROUP BY 1, 2
