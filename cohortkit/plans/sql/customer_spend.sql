-- Total price over each customer's purchase-dish pairs.
SELECT s.customer_id, CAST(SUM(d.price) AS BIGINT) AS total_price
FROM diner_purchases s JOIN dishes d ON s.product_id = d.product_id
GROUP BY s.customer_id
