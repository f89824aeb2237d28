-- Counts of till rows breaking each validity rule.
WITH k AS (SELECT DISTINCT product_id FROM dishes WHERE product_id IS NOT NULL),
r AS (
  SELECT p.*, k.product_id AS known FROM diner_purchases p LEFT JOIN k ON p.product_id = k.product_id
), c AS (
  SELECT
    COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    COUNT(*) FILTER (WHERE customer_id <> upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'))) AS untidy_customer,
    COUNT(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
    COUNT(*) FILTER (WHERE known IS NULL) AS unknown_product,
    COUNT(*) FILTER (WHERE ordered_at IS NOT NULL AND received_at IS NOT NULL
                     AND order_date <> CAST(timezone('UTC', ordered_at) AS DATE)) AS date_mismatch,
    COUNT(*) FILTER (WHERE received_at < ordered_at) AS arrived_before_order
  FROM r
)
SELECT 'null_customer' AS rule, CAST(null_customer AS BIGINT) AS violations FROM c
UNION ALL SELECT 'untidy_customer', CAST(untidy_customer AS BIGINT) FROM c
UNION ALL SELECT 'null_order_date', CAST(null_order_date AS BIGINT) FROM c
UNION ALL SELECT 'unknown_product', CAST(unknown_product AS BIGINT) FROM c
UNION ALL SELECT 'date_mismatch', CAST(date_mismatch AS BIGINT) FROM c
UNION ALL SELECT 'arrived_before_order', CAST(arrived_before_order AS BIGINT) FROM c
