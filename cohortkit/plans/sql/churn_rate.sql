-- Distinct churned customers and their share of all customers to one decimal.
WITH c AS (
  SELECT COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned,
         COUNT(DISTINCT customer_id) AS total
  FROM subscriptions
)
SELECT CAST(churned AS BIGINT) AS customers,
       CAST(CASE WHEN total > 0 THEN ((2000 * churned + total) // (2 * total)) / 10.0 END AS DECIMAL(5,1)) AS pct
FROM c
