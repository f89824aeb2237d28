-- Every purchase-dish pair with each enrolment of the buyer (or none), flagged by membership.
SELECT s.customer_id, s.order_date, d.product_name, d.price,
       CASE WHEN m.customer_id IS NULL OR m.join_date IS NULL OR s.order_date < m.join_date
            THEN 'N' ELSE 'Y' END AS member
FROM diner_purchases s
LEFT JOIN memberships m ON s.customer_id = m.customer_id
JOIN dishes d ON s.product_id = d.product_id
