-- DuckDB: each visitor's first interaction, final purchase and visits.
SELECT fullVisitorId AS user_id, min(make_timestamp(visitStartTime * 1000000)) AS first_interaction_at,
       max(make_timestamp(visitStartTime * 1000000)) FILTER (hit.eventInfo.eventAction = 'Add to Cart')
           AS final_purchase_at,
       count(DISTINCT visitId) AS visits,
       date_diff('second', first_interaction_at, final_purchase_at) AS elapsed_seconds
FROM web_sessions, unnest(hits) AS h(hit)
WHERE hit.type = 'EVENT' AND user_id IS NOT NULL
GROUP BY 1
