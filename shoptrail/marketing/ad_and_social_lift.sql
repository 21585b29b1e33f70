-- DuckDB: conversion after promoted views against conversion after other views.
WITH activity AS (
    SELECT fullVisitorId AS user_id, product.productSKU AS item_sku, visitStartTime AS t,
           hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click') AS is_view,
           hit.eventInfo.eventAction = 'Add to Cart' AS is_purchase,
           lower(trim(trafficSource.medium, ' ')) IN ('cpc', 'cpm', 'social') AS is_promoted
    FROM web_sessions, unnest(hits) AS h(hit), unnest(hit.product) AS p(product)
    WHERE hit.type = 'EVENT' AND user_id IS NOT NULL AND item_sku IS NOT NULL AND visitStartTime IS NOT NULL
), outcomes AS (
    SELECT item_sku, promoted,
           EXISTS (FROM activity AS a WHERE is_purchase AND a.user_id = v.user_id AND a.item_sku = v.item_sku
                   AND t >= since)
               AS bought
    FROM (SELECT user_id, item_sku, count(*) FILTER (is_promoted) > 0 AS promoted,
                 coalesce(min(t) FILTER (is_promoted), min(t)) AS since
          FROM activity WHERE is_view GROUP BY ALL) AS v
)
SELECT item_sku, count(*) FILTER (promoted) AS promoted_viewers,
       count(*) FILTER (promoted AND bought) AS promoted_buyers,
       count(*) FILTER (NOT promoted) AS other_viewers, count(*) FILTER (NOT promoted AND bought) AS other_buyers,
       (promoted_buyers / nullif(promoted_viewers, 0)) / (nullif(other_buyers, 0) / other_viewers) AS lift
FROM outcomes
GROUP BY 1
