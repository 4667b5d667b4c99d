SELECT customer_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM retail_orders)
JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
GROUP BY customer_id
