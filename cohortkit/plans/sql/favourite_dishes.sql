-- Each customer's most frequent product ids, ties kept, named from the menu.
WITH c AS (
  SELECT customer_id, product_id, COUNT(*) AS n
  FROM diner_purchases WHERE customer_id IS NOT NULL
  GROUP BY customer_id, product_id
), b AS (
  SELECT *, MAX(n) OVER (PARTITION BY customer_id) AS best FROM c
)
SELECT b.customer_id, d.product_name
FROM b JOIN dishes d ON b.product_id = d.product_id
WHERE b.n = b.best
