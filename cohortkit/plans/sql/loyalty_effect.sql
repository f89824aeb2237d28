-- Every member's blocks written out one by one.
WITH members AS (SELECT customer_id, min(join_date) AS joined FROM memberships WHERE customer_id IS NOT NULL GROUP BY 1),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM diner_purchases),
blocks AS (SELECT customer_id, k, joined + (30 * k)::int AS first, joined + (30 * k + 29)::int AS last
           FROM members, span, range(-60, 60) r(k)
           WHERE joined + (30 * k)::int >= lo AND joined + (30 * k + 29)::int <= hi),
present AS (SELECT k, count(*) AS members FROM blocks GROUP BY 1),
visits AS (SELECT k, count(DISTINCT (p.customer_id, p.order_date)) AS visits, coalesce(sum(price), 0) AS spend
           FROM blocks b JOIN diner_purchases p ON p.customer_id = b.customer_id AND p.order_date BETWEEN first AND last
           LEFT JOIN dishes d ON d.product_id = p.product_id GROUP BY 1)
SELECT k::int, members, coalesce(visits, 0), coalesce(spend, 0)::bigint FROM present LEFT JOIN visits USING (k)
