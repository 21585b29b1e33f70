-- DuckDB: the hundred channel paths with the most conversions.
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
), paths AS (
    SELECT string_agg(channel, ' > ' ORDER BY t) FILTER (channel IS DISTINCT FROM previous) AS path,
           bool_or(converts) AS won
    FROM (SELECT *, lag(channel) OVER (PARTITION BY user_id, journey ORDER BY t) AS previous FROM steps)
    GROUP BY user_id, journey
)
SELECT path, (row_number() OVER (ORDER BY conversions DESC, journeys DESC, path))::INT AS rank, journeys, conversions,
       conversions / journeys AS conversion_rate
FROM (SELECT path, count(*) AS journeys, count(*) FILTER (won) AS conversions FROM paths GROUP BY ALL)
QUALIFY rank <= 100
