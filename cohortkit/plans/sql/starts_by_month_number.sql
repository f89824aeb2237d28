-- Trial events per calendar month number, years merged.
SELECT CAST(month(s.start_date) AS INTEGER) AS month, CAST(COUNT(*) AS BIGINT) AS trial_customers
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'trial'
GROUP BY 1
ORDER BY 1 NULLS LAST
