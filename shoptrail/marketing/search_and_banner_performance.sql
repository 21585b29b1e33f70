-- DuckDB: what follows each search and banner click, by numbering a session's hits after their latest prompt.
WITH hits AS (
    SELECT session, unnest(hits) AS hit, generate_subscripts(hits, 1) AS place
    FROM (SELECT row_number() OVER () AS session, hits FROM web_sessions)
), events AS (
    SELECT *, hit.eventInfo.eventAction AS action, action IN ('Site Search', 'Banner Click') AS is_prompt,
           count(*) FILTER (is_prompt) OVER (PARTITION BY session ORDER BY place) AS prompt
    FROM hits
    WHERE hit.type = 'EVENT'
), prompts AS (
    SELECT max(action) FILTER (is_prompt) AS event_action, max(hit.eventInfo.eventLabel) FILTER (is_prompt) AS typed,
           bool_or(action IN ('Quickview Click', 'Product Click')) AS viewed, bool_or(action = 'Add to Cart') AS bought,
           sum(list_sum([p.productPrice FOR p IN hit.product])) FILTER (action = 'Add to Cart') AS spent
    FROM events
    WHERE prompt > 0
    GROUP BY session, prompt
)
SELECT event_action,
       trim(regexp_replace(translate(typed, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[\x20\x09-\x0D]+', ' ', 'g'), ' ') AS label,
       count(*) AS prompts, count(*) FILTER (viewed) AS with_view, count(*) FILTER (bought) AS with_purchase,
       coalesce(sum(spent), 0)::BIGINT AS revenue
FROM prompts
GROUP BY 1, 2
