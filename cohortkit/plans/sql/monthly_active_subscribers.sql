-- Paying subscribers and all subscribers at each month end of the log.
WITH span AS (
  SELECT date_trunc('month', MIN(start_date)) AS lo, date_trunc('month', MAX(start_date)) AS hi
  FROM subscriptions WHERE start_date IS NOT NULL
), months AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM span, generate_series(span.lo, span.hi, INTERVAL 1 MONTH) AS g(m)
), days AS (
  SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY customer_id, start_date
), state AS (
  SELECT m.month_end, d.customer_id, d.plan_id,
         ROW_NUMBER() OVER (PARTITION BY m.month_end, d.customer_id ORDER BY d.start_date DESC) AS rn
  FROM months m JOIN days d ON d.start_date <= m.month_end
)
SELECT m.month_end,
       CAST(COUNT(s.customer_id) FILTER (WHERE s.plan_id IN (1, 2, 3)) AS BIGINT) AS active,
       CAST(COUNT(s.customer_id) AS BIGINT) AS subscribers
FROM months m LEFT JOIN state s ON s.month_end = m.month_end AND s.rn = 1
GROUP BY m.month_end
