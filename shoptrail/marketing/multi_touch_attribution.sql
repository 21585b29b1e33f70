-- DuckDB: credit per channel under four attribution models.
WITH touches AS (
    SELECT fullVisitorId AS user_id, visitStartTime AS t, coalesce(min(trafficSource.medium), '(unknown)') AS channel,
           bool_or(coalesce(len([hit FOR hit IN hits IF hit.type = 'EVENT'
                                 AND hit.eventInfo.eventAction = 'Add to Cart']), 0) > 0)
               AS converts
    FROM web_sessions
    WHERE user_id IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, sum(converts::INT) OVER (PARTITION BY user_id ORDER BY t) - converts::INT AS journey FROM touches
), weighted AS (
    SELECT *, t = min(t) OVER whole AS opens, pow(0.5, (max(t) OVER whole - t) / 604800) AS weight
    FROM steps
    WINDOW whole AS (PARTITION BY user_id, journey)
    QUALIFY bool_or(converts) OVER whole
)
SELECT channel, count(*) FILTER (opens) AS first_touch, count(*) FILTER (converts) AS last_touch,
       sum(1 / n) AS linear, sum(weight / total) AS time_decay
FROM weighted
JOIN (SELECT user_id, journey, count(*) AS n, sum(weight) AS total FROM weighted GROUP BY ALL) USING (user_id, journey)
GROUP BY ALL
