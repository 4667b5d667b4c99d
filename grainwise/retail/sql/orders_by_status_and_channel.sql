SELECT status, channel, count(DISTINCT order_id) AS order_count
FROM retail_orders
GROUP BY status, channel
