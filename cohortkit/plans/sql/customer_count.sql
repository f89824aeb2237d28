-- Distinct subscribers with a known plan, and over all rows.
SELECT
  CAST((SELECT COUNT(DISTINCT customer_id) FROM subscriptions
        WHERE plan_id IN (SELECT plan_id FROM plans)) AS BIGINT) AS total_customers,
  CAST((SELECT COUNT(DISTINCT customer_id) FROM subscriptions) AS BIGINT) AS unique_customer
