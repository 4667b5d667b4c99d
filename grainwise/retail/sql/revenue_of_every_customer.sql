SELECT customer_id, customer_name, count(DISTINCT order_id) AS order_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM retail_customers
LEFT JOIN (SELECT DISTINCT * FROM retail_orders) USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
GROUP BY customer_id, customer_name
