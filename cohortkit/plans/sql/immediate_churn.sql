-- Trial customers whose next history entry is churn.
WITH h AS (
  SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
), n AS (
  SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS FIRST) AS next_plan
  FROM h
), c AS (
  SELECT COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 0 AND next_plan = 4) AS customers,
         COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 0) AS trialists
  FROM n
)
SELECT CAST(customers AS BIGINT) AS customers,
       CAST(CASE WHEN trialists > 0 THEN (200 * customers + trialists) // (2 * trialists) END AS BIGINT) AS pct
FROM c
