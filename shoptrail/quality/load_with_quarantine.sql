-- DuckDB: where each order detail goes, and why.
WITH checked AS (
    SELECT Line_ID AS line_id, Updated_At AS updated_at,
           concat_ws(',', if(if(isnan(Order_ID), NULL, Order_ID) IS NULL, 'Order_ID', NULL),
                     if(Customer_ID IS NULL, 'Customer_ID', NULL), if(Product_ID IS NULL, 'Product_ID', NULL),
                     if(if(isnan(Total_Amount), NULL, Total_Amount) IS NULL, 'Total_Amount', NULL)) AS missing_fields
    FROM order_details
)
SELECT line_id, updated_at, if(missing_fields = '', 'loaded', 'quarantined') AS status, missing_fields FROM checked
