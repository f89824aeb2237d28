-- Distinct (visit, dish) rows joined with themselves.
WITH names AS (SELECT product_id, min(product_name) AS dish FROM dishes WHERE product_id IS NOT NULL GROUP BY 1),
bought AS (SELECT DISTINCT customer_id, order_date, product_id FROM diner_purchases JOIN names USING (product_id)
           WHERE order_date IS NOT NULL AND upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) <> 'WALK-IN'),
one AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
every AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought)),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM bought a JOIN bought b
          USING (customer_id, order_date) WHERE a.product_id < b.product_id GROUP BY 1, 2)
SELECT a, b, na.dish, nb.dish, pairs.n, pairs.n::double * every.n / (oa.n::double * ob.n)
FROM pairs, every, names na, names nb, one oa, one ob
WHERE na.product_id = a AND nb.product_id = b AND oa.product_id = a AND ob.product_id = b
