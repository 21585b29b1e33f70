-- Rebuilds the four order tables of the current namespace from its table `transactions`.
-- Every statement can be repeated, so after a stop the script is simply run again.
-- The tables are laid out as the library lays out its own, so either can rebuild them.

CREATE TABLE IF NOT EXISTS orders (order_date DATE, order_id BIGINT, user_id STRING, revenue_sum BIGINT)
USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION 'orders/table-data=current';

CREATE TABLE IF NOT EXISTS items (
    item_sku STRING, item_name STRING,
    item_category_l1 STRING, item_category_l2 STRING, item_category_l3 STRING, item_price BIGINT)
USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION 'items/table-data=current';

CREATE TABLE IF NOT EXISTS orders_items (order_date DATE, order_id BIGINT, user_id STRING, item_sku STRING)
USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION 'orders_items/table-data=current';

CREATE TABLE IF NOT EXISTS orders_items_all (
    order_date DATE, order_id BIGINT, user_id STRING, item_sku STRING, item_name STRING,
    item_category_l1 STRING, item_category_l2 STRING, item_category_l3 STRING, item_price BIGINT)
USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION 'orders_items_all/table-data=current';

CREATE TABLE IF NOT EXISTS cart_totals (
    order_date DATE, order_id BIGINT, user_id STRING, item_sku STRING, revenue BIGINT)
USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION 'cart_totals/table-data=current';

-- Timestamps are read here and nowhere else, so a malformed one stops the script before any of the
-- four tables is touched. The map holds each zone's hours ahead of UTC.
INSERT OVERWRITE cart_totals
WITH carts AS (
    SELECT *, event_timestamp_utc AS text, substring_index(event_timestamp_utc, ' ', -1) AS zone
    FROM transactions
    WHERE array_contains(:purchase_actions, event_action)
), timed AS (
    SELECT *,
           IF(text RLIKE r'\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? [^ ]+\z',
              try_cast(substring_index(text, ' ', 2) AS TIMESTAMP_NTZ), NULL)
           - coalesce(
               INTERVAL 1 HOUR * try_element_at(
                   map('UTC', 0, 'GMT', 0, 'Z', 0, 'CET', 1, 'CEST', 2, 'EET', 2, 'EEST', 3, 'EST', -5, 'EDT', -4,
                       'CST', -6, 'CDT', -5, 'MST', -7, 'MDT', -6, 'PST', -8, 'PDT', -7), zone),
               IF(zone RLIKE r'\A[+-]([01]\d|2[0-3]):[0-5]\d\z', try_cast(zone AS INTERVAL HOUR TO MINUTE), NULL)
           ) AS utc
    FROM carts
)
SELECT IF(utc IS NULL AND text IS NOT NULL, raise_error('Malformed timestamp: ' || text), CAST(utc AS DATE)),
       visit_id, visitor_id, item_sku, sum(transaction_revenue_currency)
FROM timed
GROUP BY ALL;

INSERT OVERWRITE orders
SELECT order_date, order_id, user_id, sum(revenue) FROM cart_totals GROUP BY ALL;

INSERT OVERWRITE items
SELECT DISTINCT item_sku, item_name, item_category_l1, item_category_l2, item_category_l3, item_price
FROM transactions;

INSERT OVERWRITE orders_items
SELECT order_date, order_id, user_id, item_sku FROM cart_totals;

-- An inner join plus the unordered items: unlike an outer join, it can be split on a best-selling SKU.
-- A SKU's variants are salted into tiles of about 64 and its orders dealt to each, so that no task writes
-- many times more than it reads.
INSERT OVERWRITE orders_items_all
WITH categorised AS (SELECT * FROM items WHERE item_category_l1 <> ''),
crowded AS (SELECT item_sku, ceil(count(*) / 64) AS tiles FROM categorised GROUP BY item_sku HAVING tiles > 1),
variants AS (
    SELECT /*+ REBALANCE */ c.*, pmod(xxhash64(c.*), coalesce(tiles, 1)) AS tile
    FROM categorised c LEFT JOIN crowded ON crowded.item_sku = c.item_sku
), dealt AS (
    SELECT o.*, explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile
    FROM orders_items o LEFT JOIN crowded ON crowded.item_sku = o.item_sku
)
SELECT /*+ MERGE(v) */ o.order_date, o.order_id, o.user_id, v.* EXCEPT (tile)
FROM variants v JOIN dealt o ON o.item_sku = v.item_sku AND o.tile = v.tile
UNION ALL
SELECT NULL, NULL, NULL, c.*
FROM categorised c ANTI JOIN (SELECT DISTINCT item_sku FROM orders_items) o ON o.item_sku = c.item_sku;
