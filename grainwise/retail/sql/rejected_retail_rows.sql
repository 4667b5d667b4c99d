WITH RECURSIVE nodes (table_name, row_key, incomplete) AS (
    SELECT 'retail_categories', category_id, category_name IS NULL FROM retail_categories
    UNION
    SELECT 'retail_customers', customer_id, customer_name IS NULL OR country IS NULL OR signup_date IS NULL
    FROM retail_customers
    UNION
    SELECT 'retail_products', product_id,
           product_name IS NULL OR category_id IS NULL OR unit_price IS NULL OR is_active IS NULL
    FROM retail_products
    UNION
    SELECT 'retail_orders', order_id, customer_id IS NULL OR order_date IS NULL OR status IS NULL OR channel IS NULL
    FROM retail_orders
    UNION
    SELECT 'retail_order_items', order_item_id,
           order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
    FROM retail_order_items
),
links (table_name, row_key, parent_table, parent_key) AS (
    SELECT 'retail_categories', category_id, 'retail_categories', parent_category_id FROM retail_categories
    UNION SELECT 'retail_products', product_id, 'retail_categories', category_id FROM retail_products
    UNION SELECT 'retail_orders', order_id, 'retail_customers', customer_id FROM retail_orders
    UNION SELECT 'retail_order_items', order_item_id, 'retail_orders', order_id FROM retail_order_items
    UNION SELECT 'retail_order_items', order_item_id, 'retail_products', product_id FROM retail_order_items
),
faults AS (
    SELECT table_name, row_key, 'missing_value' AS reason FROM nodes WHERE incomplete
    UNION
    SELECT l.table_name, l.row_key, 'orphan'
    FROM links l
    ANTI JOIN nodes n ON n.table_name = parent_table AND n.row_key = parent_key
    WHERE parent_key IS NOT NULL
),
sound_links AS (
    SELECT * FROM links ANTI JOIN faults USING (table_name, row_key)
),
rejected AS (
    SELECT *, 0 AS distance FROM faults
    UNION
    SELECT l.table_name, l.row_key, 'parent_rejected', distance + 1
    FROM sound_links l
    JOIN rejected r ON r.table_name = parent_table AND r.row_key = parent_key
)
SELECT table_name, row_key, min(reason) AS reason, min(distance) AS distance
FROM rejected
GROUP BY table_name, row_key
