SELECT order_id, product_id, count(*) AS line_count, min(order_item_id) AS first_order_item_id
FROM (SELECT DISTINCT * FROM retail_order_items)
GROUP BY order_id, product_id
HAVING count(*) > 1 OR order_id IS NULL OR product_id IS NULL
