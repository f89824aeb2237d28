-- Customers per plan in force on 2020-12-31.
WITH r AS (
  SELECT customer_id, plan_id,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC NULLS LAST) AS rn
  FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date <= DATE '2020-12-31'
), c AS (SELECT plan_id, COUNT(*) AS customers FROM r WHERE rn = 1 GROUP BY plan_id),
t AS (SELECT SUM(customers) AS total FROM c),
names AS (SELECT plan_id, MIN(plan_name) AS plan_name FROM plans GROUP BY plan_id)
SELECT c.plan_id, names.plan_name, CAST(c.customers AS BIGINT) AS customers,
       CAST(((2000 * c.customers + t.total) // (2 * t.total)) / 10.0 AS DECIMAL(5,1)) AS pct
FROM c CROSS JOIN t LEFT JOIN names ON names.plan_id = c.plan_id
