-- Items, revenue and distinct customers per business day over purchase-dish pairs.
SELECT p.order_date,
       CAST(COUNT(*) AS BIGINT) AS items,
       CAST(SUM(d.price) AS BIGINT) AS revenue,
       CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS customers
FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id
WHERE p.order_date IS NOT NULL
GROUP BY p.order_date
