-- First date and event count per plan name after 2020.
SELECT p.plan_name, MIN(s.start_date) AS mn_date, CAST(COUNT(*) AS BIGINT) AS eventcount
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.start_date >= DATE '2021-01-01'
GROUP BY p.plan_name
