-- DuckDB: SKUs connected by shared names, by following every chain.
WITH RECURSIVE named AS (
    SELECT DISTINCT item_sku, item_name FROM transactions WHERE item_sku <> ''
), links AS (
    SELECT DISTINCT a.item_sku AS here, b.item_sku AS there
    FROM named AS a JOIN named AS b USING (item_name)
    WHERE item_name NOT IN ('', '(not set)')
), reached(item_sku, relative) AS (
    SELECT item_sku, item_sku FROM named
    UNION
    SELECT item_sku, there FROM reached JOIN links ON here = relative
)
SELECT item_sku, min(relative) AS family_id, count(DISTINCT relative) AS family_size FROM reached GROUP BY ALL
