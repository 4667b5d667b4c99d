SELECT DISTINCT order_item_id, order_id, order_date, status, customer_id, customer_name, product_id, product_name,
       category_name, quantity, i.unit_price AS billed_price, p.unit_price AS catalogue_price,
       quantity * i.unit_price::DECIMAL(38, 2) AS line_amount
FROM retail_order_items i
JOIN retail_orders USING (order_id)
JOIN retail_customers USING (customer_id)
JOIN retail_products p USING (product_id)
JOIN retail_categories USING (category_id)
