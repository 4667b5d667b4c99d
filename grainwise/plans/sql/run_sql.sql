WITH RECURSIVE
-- include kept_retail
SELECT country, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (WHERE order_item_id IS NOT NULL) AS buyer_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM kept_customers
LEFT JOIN kept_orders USING (customer_id)
LEFT JOIN kept_order_items USING (order_id)
GROUP BY country
