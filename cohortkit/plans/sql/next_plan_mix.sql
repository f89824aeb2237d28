-- Distribution of the plan directly after a trial entry.
WITH h AS (
  SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
), n AS (
  SELECT *,
    LEAD(plan_id) OVER w AS next_plan,
    LEAD(1) OVER w AS has_next
  FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS FIRST)
), m AS (
  SELECT p.plan_name, COUNT(*) AS customers
  FROM n JOIN plans p ON p.plan_id = n.next_plan
  WHERE n.plan_id = 0 AND n.has_next IS NOT NULL
  GROUP BY p.plan_name
), t AS (SELECT SUM(customers) AS total FROM m)
SELECT m.plan_name, CAST(m.customers AS BIGINT) AS customers,
       CAST(((2000 * m.customers + t.total) // (2 * t.total)) / 10.0 AS DECIMAL(5,1)) AS pct
FROM m, t
