-- Churn events and a truncated percentage over distinct customers.
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE p.plan_name = 'churn') AS totalcustomer,
         COUNT(DISTINCT s.customer_id) AS customers
  FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
)
SELECT CAST(totalcustomer AS BIGINT) AS totalcustomer,
       CAST(CASE WHEN customers > 0 THEN (totalcustomer * 100) // customers END AS DECIMAL(20,2)) AS churned
FROM c
