-- Pro annual events dated in 2020.
SELECT CAST(COUNT(s.customer_id) AS BIGINT) AS count
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'pro annual' AND s.start_date >= DATE '2020-01-01' AND s.start_date < DATE '2021-01-01'
