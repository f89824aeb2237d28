-- One dish per customer: earliest date, then lowest product id, then name.
WITH p AS (
  SELECT s.customer_id, s.order_date, s.product_id, d.product_name,
         ROW_NUMBER() OVER (PARTITION BY s.customer_id
                            ORDER BY s.order_date, s.product_id, d.product_name) AS rn
  FROM diner_purchases s JOIN dishes d ON s.product_id = d.product_id
  WHERE s.customer_id IS NOT NULL AND s.order_date IS NOT NULL
)
SELECT customer_id, product_name AS product FROM p WHERE rn = 1
