SELECT p.*
FROM retail_products p
LEFT JOIN retail_order_items i USING (product_id)
WHERE i.order_item_id IS NULL
