WITH pairs AS (
  SELECT order_date, product_name, price,
         CASE WHEN EXISTS (SELECT 1 FROM memberships m WHERE m.customer_id = p.customer_id AND m.join_date <= p.order_date)
              THEN 'Y' ELSE 'N' END AS member
  FROM diner_purchases p JOIN dishes d ON d.product_id = p.product_id)
SELECT grouping(order_date) = 0, grouping(product_name) = 0, grouping(member) = 0, order_date, product_name, member,
       count(*), sum(price)::bigint
FROM pairs GROUP BY CUBE (order_date, product_name, member) HAVING count(*) > 0
