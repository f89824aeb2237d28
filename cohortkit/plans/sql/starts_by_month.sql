-- Trial events per calendar month, keyed by the month's first day.
SELECT CAST(date_trunc('month', s.start_date) AS DATE) AS month_start,
       CAST(COUNT(*) AS BIGINT) AS trial_customers
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE p.plan_name = 'trial' AND s.start_date IS NOT NULL
GROUP BY 1
ORDER BY 1
