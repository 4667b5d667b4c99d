WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS all_orders
    FROM (SELECT DISTINCT order_id, product_id FROM retail_order_items WHERE order_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       min(a.all_orders) AS orders_a, min(b.all_orders) AS orders_b
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b
HAVING count(*) >= 2
