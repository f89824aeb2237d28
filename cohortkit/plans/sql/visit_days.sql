-- Distinct purchase dates per customer.
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS visited_times
FROM diner_purchases
GROUP BY customer_id
