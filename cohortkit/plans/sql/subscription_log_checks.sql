-- Counts of plan-log rows breaking each validity rule.
WITH k AS (SELECT DISTINCT plan_id FROM plans WHERE plan_id IS NOT NULL),
r AS (SELECT s.*, k.plan_id AS known FROM subscriptions s LEFT JOIN k ON s.plan_id = k.plan_id),
dup AS (
  SELECT COALESCE(SUM(n - 1), 0) AS v FROM (
    SELECT COUNT(*) AS n FROM subscriptions GROUP BY customer_id, plan_id, start_date, logged_at)
),
conf AS (
  SELECT COALESCE(SUM(n), 0) AS v FROM (
    SELECT COUNT(*) AS n, COUNT(DISTINCT plan_id) AS p FROM subscriptions
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY customer_id, start_date) WHERE p > 1
)
SELECT 'null_customer' AS rule, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS violations FROM r
UNION ALL SELECT 'null_start_date', CAST(COUNT(*) FILTER (WHERE start_date IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'unknown_plan', CAST(COUNT(*) FILTER (WHERE known IS NULL) AS BIGINT) FROM r
UNION ALL SELECT 'repeated_row', CAST(v AS BIGINT) FROM dup
UNION ALL SELECT 'same_day_conflict', CAST(v AS BIGINT) FROM conf
