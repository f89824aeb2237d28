-- Items and amount each member bought before joining.
SELECT m.customer_id, CAST(COUNT(*) AS BIGINT) AS total_items,
       CAST(SUM(d.price) AS BIGINT) AS money_spent
FROM memberships m
JOIN diner_purchases s ON s.customer_id = m.customer_id AND s.order_date < m.join_date
JOIN dishes d ON d.product_id = s.product_id
GROUP BY m.customer_id
