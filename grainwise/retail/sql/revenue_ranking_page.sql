WITH buyers AS (
    SELECT customer_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM retail_orders)
    JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
    GROUP BY customer_id
    HAVING customer_id IS NOT NULL AND revenue IS NOT NULL
)
SELECT row_number() OVER (ORDER BY revenue DESC, customer_id) AS position, customer_id, revenue
FROM buyers
ORDER BY revenue DESC, customer_id
LIMIT 20 OFFSET 40
