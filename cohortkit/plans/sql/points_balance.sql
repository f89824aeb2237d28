-- Members' promotion-rule points on purchases up to 2021-12-31.
SELECT s.customer_id,
       CAST(SUM(d.price * CASE
         WHEN d.product_name = 'sushi' THEN 20
         WHEN s.order_date - m.join_date BETWEEN 0 AND 6 THEN 20
         ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases s
JOIN dishes d ON s.product_id = d.product_id
JOIN memberships m ON m.customer_id = s.customer_id
WHERE s.order_date <= DATE '2021-12-31'
GROUP BY s.customer_id
