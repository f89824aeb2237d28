-- Events per plan name.
SELECT p.plan_name, CAST(COUNT(*) AS BIGINT) AS total_customers
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
GROUP BY p.plan_name
