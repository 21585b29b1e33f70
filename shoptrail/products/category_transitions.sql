-- DuckDB: moves between the categories of neighbouring views.
WITH numbered AS (
    SELECT session, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM (SELECT hits, row_number() OVER () AS session FROM web_sessions)
), neighbours AS (
    SELECT string_split(hit.product[1].v2ProductCategory, '/')[2] AS from_category,
           lead(from_category) OVER (PARTITION BY session ORDER BY place) AS to_category
    FROM numbered
    WHERE hit.type = 'EVENT' AND hit.eventInfo.eventAction IN ('Quickview Click', 'Product Click')
        AND from_category <> ''
)
SELECT from_category, to_category, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM neighbours
WHERE to_category IS NOT NULL
GROUP BY 1, 2
