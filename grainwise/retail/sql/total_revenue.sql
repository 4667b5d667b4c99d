SELECT count(*) AS line_count, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM retail_order_items)
