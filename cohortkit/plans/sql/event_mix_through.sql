-- Each plan name's share of plan events up to 2020-12-31.
WITH e AS (
  SELECT p.plan_name, COUNT(s.customer_id) AS n, COUNT(*) AS a
  FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.start_date <= DATE '2020-12-31'
  GROUP BY p.plan_name
), t AS (SELECT SUM(a) AS total FROM e)
SELECT e.plan_name, CAST(e.n AS BIGINT) AS totalcountbyplan,
       CAST(CASE WHEN t.total > 0 THEN ((200 * e.n + t.total) // (2 * t.total)) / 100.0 END AS DECIMAL(20,2)) AS perct
FROM e, t
