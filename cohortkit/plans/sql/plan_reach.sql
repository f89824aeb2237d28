-- Non-trial events of trial customers per plan name, over trial events, as a two-place fraction.
WITH t AS (SELECT DISTINCT customer_id FROM subscriptions WHERE plan_id = 0 AND customer_id IS NOT NULL),
d AS (
  SELECT COUNT(*) AS n FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE p.plan_name = 'trial' AND s.customer_id IS NOT NULL
),
r AS (
  SELECT p.plan_name, COUNT(*) AS n
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.customer_id IN (SELECT customer_id FROM t) AND p.plan_name <> 'trial'
  GROUP BY p.plan_name
)
SELECT r.plan_name, CAST(r.n AS BIGINT) AS totalcountbyplan,
       CAST(CASE WHEN d.n > 0 THEN ((200 * r.n + d.n) // (2 * d.n)) / 100.0 END AS DECIMAL(20,2)) AS totalperctbyplan
FROM r, d
