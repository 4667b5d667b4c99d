SELECT DISTINCT order_item_id, quantity, unit_price, quantity * unit_price::DECIMAL(38, 2) AS line_amount
FROM retail_order_items
