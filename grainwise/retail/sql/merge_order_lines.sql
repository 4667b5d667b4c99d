SELECT order_id, product_id, count(*) AS line_count, sum(i.quantity)::BIGINT AS quantity,
       CASE WHEN count(DISTINCT i.unit_price) = 1 THEN min(i.unit_price) END AS unit_price,
       sum(i.quantity * i.unit_price::DECIMAL(38, 2)) AS amount
FROM (SELECT DISTINCT * FROM retail_order_items) i
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
