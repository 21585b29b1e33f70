-- All order lines. Names are quoted because databases that fold to upper case hold them in lower case.
SELECT "order_date", "order_id", "user_id", "item_sku", "item_name",
       "item_category_l1", "item_category_l2", "item_category_l3", "item_price"
FROM "orders_items_all";
