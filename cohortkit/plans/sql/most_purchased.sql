-- Menu rows of the most often bought product id.
WITH c AS (SELECT product_id, COUNT(*) AS n FROM diner_purchases GROUP BY product_id)
SELECT d.product_name, CAST(c.n AS BIGINT) AS total_count
FROM c JOIN dishes d ON c.product_id = d.product_id
WHERE c.n = (SELECT MAX(n) FROM c)
