-- DuckDB: returning visitors and buyers per weekly cohort.
WITH visits AS (
    SELECT fullVisitorId AS user_id, date_trunc('week', make_timestamp(visitStartTime * 1000000))::DATE AS week,
           coalesce(len([hit FOR hit IN hits IF hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart']),
                    0) > 0 AS bought
    FROM web_sessions
    WHERE user_id IS NOT NULL AND week IS NOT NULL
), cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, min(week) AS cohort_week FROM visits GROUP BY ALL)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (bought) AS buyers, active_users / cohort_size AS retention
FROM visits JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
