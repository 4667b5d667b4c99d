SELECT DISTINCT order_item_id, i.unit_price AS billed, p.unit_price AS catalogue,
       quantity * (i.unit_price - p.unit_price)::DECIMAL(38, 2) AS revenue_gap
FROM retail_order_items i
JOIN retail_products p USING (product_id)
