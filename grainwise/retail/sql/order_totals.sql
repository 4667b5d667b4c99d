SELECT order_id, customer_id, count(*) AS line_count, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
FROM (SELECT DISTINCT * FROM retail_orders)
JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
GROUP BY order_id, customer_id
