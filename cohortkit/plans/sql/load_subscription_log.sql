-- The loaded subscriptions table: every log row, three columns, values unchanged.
SELECT customer_id, plan_id, start_date FROM subscriptions
