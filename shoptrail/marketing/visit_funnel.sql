-- DuckDB: funnel stages, by matching each session as a string with one letter per hit.
WITH spelled AS (
    SELECT device.deviceCategory AS device_category, trafficSource.medium AS traffic_medium,
           array_to_string([concat(if(hit.transaction.transactionId IS NOT NULL, 'P', ''),
                                   if(hit.type = 'EVENT' AND hit.eventInfo.eventAction = 'Add to Cart', 'C', ''),
                                   if(hit.type = 'EVENT'
                                      AND hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click'), 'V', ''))
                            FOR hit IN hits], '') AS letters
    FROM web_sessions
)
SELECT device_category, traffic_medium, count(*) AS sessions, count(*) FILTER (letters LIKE '%V%') AS viewed,
       count(*) FILTER (letters LIKE '%V%C%') AS carted, count(*) FILTER (letters LIKE '%V%C%P%') AS paid
FROM spelled
GROUP BY ALL
