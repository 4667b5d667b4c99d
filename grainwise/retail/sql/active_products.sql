SELECT product_id, product_name, category_id, unit_price
FROM retail_products
WHERE is_active = 1
