-- Every purchase-dish pair on each customer's earliest date.
WITH p AS (
  SELECT s.customer_id, s.order_date, d.product_name
  FROM diner_purchases s JOIN dishes d ON s.product_id = d.product_id
), f AS (
  SELECT customer_id, MIN(order_date) AS first_date FROM p GROUP BY customer_id
)
SELECT p.customer_id, p.product_name AS product
FROM p JOIN f ON p.customer_id IS NOT DISTINCT FROM f.customer_id
WHERE p.order_date IS NOT DISTINCT FROM f.first_date
