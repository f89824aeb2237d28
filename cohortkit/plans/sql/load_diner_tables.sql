-- The loaded purchases table: every till row, three columns, values unchanged.
SELECT customer_id, order_date, product_id FROM diner_purchases
