-- Direct plan-to-plan transitions and the customers making them.
WITH h AS (
  SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
), n AS (
  SELECT *, LEAD(plan_id) OVER w AS next_plan, LEAD(1) OVER w AS has_next
  FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id NULLS FIRST)
)
SELECT plan_id AS from_plan, next_plan AS to_plan, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM n WHERE has_next IS NOT NULL
GROUP BY 1, 2
