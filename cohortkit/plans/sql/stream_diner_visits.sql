WITH rows AS (SELECT customer_id, ordered_at, ordered_at - lag(ordered_at) OVER w AS gap FROM diner_purchases
              WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ordered_at)),
numbered AS (SELECT *, sum((gap IS NULL OR gap > INTERVAL 60 MINUTE)::int) OVER (PARTITION BY customer_id ORDER BY ordered_at) AS visit FROM rows)
SELECT customer_id, min(ordered_at), max(ordered_at), count(*) FROM numbered GROUP BY customer_id, visit
