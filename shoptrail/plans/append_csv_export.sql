-- DuckDB: the order details as they come back from CSV, where NaN and empty text are null.
SELECT Line_ID AS line_id, Customer_ID::VARCHAR AS customer_id, nullif(Product_ID, '') AS product_id,
       nullif(Quantity, '') AS quantity, if(isnan(Total_Amount), NULL, Total_Amount) AS total_amount,
       Updated_At AS updated_at,
       nullif(Note, '') AS note
FROM order_details
