-- Each customer's ordered plan path with first and last dates.
WITH h AS (
  SELECT DISTINCT customer_id, start_date, plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
)
SELECT customer_id,
       CAST(list(plan_id ORDER BY start_date, plan_id NULLS FIRST) AS INTEGER[]) AS path,
       MIN(start_date) AS first_date, MAX(start_date) AS last_date, CAST(COUNT(*) AS BIGINT) AS events
FROM h GROUP BY customer_id
