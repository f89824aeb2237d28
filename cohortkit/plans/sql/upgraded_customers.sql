-- Distinct customers starting the annual plan in 2020.
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM subscriptions
WHERE plan_id = 3 AND start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'
