-- Distinct customers moving directly from pro monthly to basic monthly within 2020.
WITH h AS (
  SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
), n AS (
  SELECT *, LEAD(plan_id) OVER w AS next_plan, LEAD(start_date) OVER w AS next_date
  FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS FIRST)
)
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM n
WHERE plan_id = 2 AND next_plan = 1 AND next_date >= DATE '2020-01-01' AND next_date < DATE '2021-01-01'
