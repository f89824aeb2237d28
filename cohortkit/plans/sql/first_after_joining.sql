-- Dishes on each member's first purchase date on or after joining.
WITH pr AS (
  SELECT m.customer_id, s.order_date, s.product_id
  FROM memberships m JOIN diner_purchases s
    ON s.customer_id = m.customer_id AND s.order_date >= m.join_date
), f AS (SELECT customer_id, MIN(order_date) AS d FROM pr GROUP BY customer_id)
SELECT pr.customer_id, dm.product_name
FROM pr JOIN f ON pr.customer_id = f.customer_id AND pr.order_date = f.d
JOIN dishes dm ON dm.product_id = pr.product_id
