WITH RECURSIVE
-- include kept_retail
, links (table_name, column_name, row_key, parent_key) AS (
    SELECT 'retail_categories', 'parent_category_id', category_id, parent_category_id FROM kept_categories
    UNION ALL SELECT 'retail_products', 'category_id', product_id, category_id FROM kept_products
    UNION ALL SELECT 'retail_orders', 'customer_id', order_id, customer_id FROM kept_orders
    UNION ALL SELECT 'retail_order_items', 'order_id', order_item_id, order_id FROM kept_order_items
    UNION ALL SELECT 'retail_order_items', 'product_id', order_item_id, product_id FROM kept_order_items
)
FROM links
WINDOW reference AS (PARTITION BY table_name, column_name)
QUALIFY parent_key IN (min(parent_key) OVER reference, max(parent_key) OVER reference)
