-- Ten points per currency unit, doubled for sushi.
SELECT s.customer_id,
       CAST(SUM(d.price * CASE WHEN d.product_name = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases s JOIN dishes d ON s.product_id = d.product_id
GROUP BY s.customer_id
