-- The ledger with a date rank (gaps after ties) over each customer's dated member rows.
WITH l AS (
  SELECT s.customer_id, s.order_date, d.product_name, d.price,
         CASE WHEN m.customer_id IS NULL OR m.join_date IS NULL OR s.order_date < m.join_date
              THEN 'N' ELSE 'Y' END AS member
  FROM diner_purchases s
  LEFT JOIN memberships m ON s.customer_id = m.customer_id
  JOIN dishes d ON s.product_id = d.product_id
)
SELECT customer_id, order_date, product_name, price, member,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS ranking
FROM l WHERE member = 'Y' AND order_date IS NOT NULL
UNION ALL
SELECT customer_id, order_date, product_name, price, member, CAST(NULL AS INTEGER) AS ranking
FROM l WHERE member = 'N'
ORDER BY customer_id, order_date, product_name
