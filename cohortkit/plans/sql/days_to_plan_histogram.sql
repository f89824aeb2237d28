-- Trial-to-annual event pairs counted in 30-day bins.
WITH pairs AS (
  SELECT b.start_date - a.start_date AS d
  FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
  WHERE a.plan_id = 0 AND b.plan_id = 3 AND a.start_date IS NOT NULL AND b.start_date IS NOT NULL
), binned AS (
  SELECT CASE WHEN d < 0 THEN 0 WHEN d >= 360 THEN 13 ELSE d // 30 + 1 END AS b FROM pairs
)
SELECT CAST((b - 1) * 30 AS VARCHAR) || ' - ' || CAST(b * 30 AS VARCHAR) || ' days' AS breakdown,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM binned GROUP BY b ORDER BY b
