-- Churn events of trial customers who never paid, over trial events, truncated.
WITH t AS (SELECT DISTINCT customer_id FROM subscriptions WHERE plan_id = 0 AND customer_id IS NOT NULL),
p AS (SELECT DISTINCT customer_id FROM subscriptions WHERE plan_id IN (1, 2, 3) AND customer_id IS NOT NULL),
c AS (
  SELECT COUNT(*) AS n FROM subscriptions s
  WHERE s.plan_id = 4 AND s.customer_id IN (SELECT customer_id FROM t)
    AND s.customer_id NOT IN (SELECT customer_id FROM p)
),
d AS (SELECT COUNT(*) AS n FROM subscriptions WHERE plan_id = 0)
SELECT CAST(c.n AS BIGINT) AS churnedcount,
       CAST(CASE WHEN d.n > 0 THEN (c.n * 100) // d.n END AS BIGINT) AS perc_churned
FROM c, d
