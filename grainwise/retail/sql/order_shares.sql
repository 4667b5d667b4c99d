WITH totals AS (
    SELECT order_id, customer_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_total
    FROM (SELECT DISTINCT * FROM retail_orders)
    JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
    GROUP BY order_id, customer_id
)
SELECT order_id, customer_id, order_total, revenue, order_total::DOUBLE / nullif(revenue, 0)::DOUBLE AS share
FROM totals
JOIN (SELECT customer_id, sum(order_total) AS revenue FROM totals GROUP BY customer_id) USING (customer_id)
