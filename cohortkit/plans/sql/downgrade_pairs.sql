-- Pairs of a pro monthly event and a same-day-or-later basic monthly event of one customer.
SELECT CAST(COUNT(*) AS BIGINT) AS downgraded
FROM subscriptions a JOIN subscriptions b ON a.customer_id = b.customer_id
WHERE a.plan_id = 2 AND b.plan_id = 1 AND b.start_date >= a.start_date
