-- Mean days from each customer's first event to each later annual-plan event.
WITH f AS (
  SELECT customer_id, MIN(start_date) AS first_date FROM subscriptions
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(AVG(s.start_date - f.first_date) AS DOUBLE) AS average_upgrade
FROM subscriptions s JOIN f ON s.customer_id = f.customer_id
WHERE s.plan_id = 3 AND s.start_date > f.first_date
