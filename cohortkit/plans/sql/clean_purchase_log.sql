WITH tidy AS (SELECT DISTINCT nullif(upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')), '') AS customer_id,
                     order_date, product_id, ordered_at, received_at FROM diner_purchases)
SELECT * FROM tidy
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IN (SELECT product_id FROM dishes WHERE product_id IS NOT NULL)
  AND NOT coalesce(order_date <> ordered_at::date AND received_at IS NOT NULL, false) AND NOT coalesce(received_at < ordered_at, false)
