-- The five menu rows by price (missing price first), then id, then name.
SELECT product_id, product_name, price
FROM dishes
ORDER BY price DESC NULLS FIRST, product_id ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT 5
