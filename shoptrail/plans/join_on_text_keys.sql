-- DuckDB: order details joined to the feed on keys written as text.
SELECT visit_id::VARCHAR AS order_id, visitor_id AS user_id, item_sku, Line_ID AS line_id, event_action, item_price
FROM order_details
JOIN transactions ON Order_ID = visit_id AND Customer_ID::VARCHAR = visitor_id AND Product_ID = item_sku
