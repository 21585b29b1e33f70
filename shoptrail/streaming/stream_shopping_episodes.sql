-- DuckDB: each visitor's sessions grouped at gaps of more than a day.
WITH visits AS (
    SELECT fullVisitorId AS user_id, visitStartTime AS t, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap,
           coalesce(len([hit FOR hit IN hits IF hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart']),
                    0) > 0 AS bought
    FROM web_sessions
    WHERE user_id IS NOT NULL AND t IS NOT NULL
)
SELECT user_id, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(max(t) * 1000000) AS last_visit_at,
       count(*) AS sessions, bool_or(bought) AS has_purchase
FROM (SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY user_id ORDER BY t) AS episode FROM visits)
GROUP BY user_id, episode
