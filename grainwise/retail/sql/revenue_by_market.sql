SELECT country, channel, status, count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_id) AS order_count,
       count(order_item_id) AS line_count, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM retail_orders)
LEFT JOIN retail_customers USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
GROUP BY country, channel, status
