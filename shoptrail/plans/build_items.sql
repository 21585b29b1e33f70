-- DuckDB: the item variants.
SELECT DISTINCT item_sku, item_name, item_category_l1, item_category_l2, item_category_l3, item_price FROM transactions
