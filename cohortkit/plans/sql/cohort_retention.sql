-- Monthly cohorts of new customers and how many are on a paid plan at each later month end.
WITH days AS (
  SELECT customer_id, start_date, MAX(plan_id) AS plan_id FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL GROUP BY customer_id, start_date
), cust AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month
  FROM days GROUP BY customer_id
), last_m AS (SELECT CAST(date_trunc('month', MAX(start_date)) AS DATE) AS lm FROM days),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cust GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, s.cohort_size, g.m,
         CAST(datediff('month', s.cohort_month, g.m) AS INTEGER) AS months_since,
         CAST(last_day(g.m) AS DATE) AS month_end
  FROM sizes s, last_m, generate_series(s.cohort_month, last_m.lm, INTERVAL 1 MONTH) AS g(m)
), state AS (
  SELECT g.cohort_month, g.month_end, c.customer_id, d.plan_id,
         ROW_NUMBER() OVER (PARTITION BY g.cohort_month, g.month_end, c.customer_id ORDER BY d.start_date DESC) AS rn
  FROM grid g JOIN cust c ON c.cohort_month = g.cohort_month
  JOIN days d ON d.customer_id = c.customer_id AND d.start_date <= g.month_end
)
SELECT g.cohort_month, g.months_since, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(s.customer_id) FILTER (WHERE s.plan_id IN (1, 2, 3)) AS BIGINT) AS retained
FROM grid g LEFT JOIN state s ON s.cohort_month = g.cohort_month AND s.month_end = g.month_end AND s.rn = 1
GROUP BY g.cohort_month, g.months_since, g.cohort_size
