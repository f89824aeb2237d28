-- Each subscriber's latest plan by start date, then logged time, then plan id.
SELECT customer_id, plan_id, start_date
FROM (
  SELECT customer_id, plan_id, start_date,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY start_date DESC, logged_at DESC, plan_id DESC NULLS LAST) AS rn
  FROM subscriptions
  WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
) WHERE rn = 1
