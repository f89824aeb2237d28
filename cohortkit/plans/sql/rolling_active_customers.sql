WITH visits AS (SELECT DISTINCT customer_id, order_date FROM diner_purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::date AS day FROM visits)
SELECT day, count(DISTINCT customer_id) FROM days LEFT JOIN visits ON order_date BETWEEN day - 29 AND day GROUP BY 1
