-- Customers by days from first event to first annual-plan event, in 30-day bands.
WITH c AS (
  SELECT customer_id, MIN(start_date) AS first_date,
         MIN(start_date) FILTER (WHERE plan_id = 3) AS target_date
  FROM subscriptions WHERE customer_id IS NOT NULL GROUP BY customer_id
), d AS (
  SELECT greatest(target_date - first_date, 0) AS days FROM c WHERE target_date IS NOT NULL
), b AS (
  SELECT greatest(CAST(ceil(days / 30.0) AS BIGINT), 1) AS i, days FROM d
)
SELECT CASE WHEN i = 1 THEN '0-30 days'
            ELSE CAST(30 * i - 29 AS VARCHAR) || '-' || CAST(30 * i AS VARCHAR) || ' days' END AS band,
       CAST(COUNT(*) AS BIGINT) AS customers, CAST(AVG(days) AS DOUBLE) AS avg_days
FROM b GROUP BY i ORDER BY i
