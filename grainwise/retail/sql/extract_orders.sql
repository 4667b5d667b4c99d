WITH RECURSIVE
o AS (SELECT DISTINCT * FROM retail_orders WHERE starts_with(order_date, '2025-06-')),
i AS (SELECT DISTINCT * FROM retail_order_items SEMI JOIN o USING (order_id)),
u AS (FROM retail_customers SEMI JOIN o USING (customer_id)),
p AS (FROM retail_products SEMI JOIN i USING (product_id)),
c AS (
    FROM retail_categories SEMI JOIN p USING (category_id)
    UNION
    SELECT up.* FROM retail_categories up JOIN c ON c.parent_category_id = up.category_id
),
listed (table_name, row_key, orphan) AS (
    SELECT 'retail_customers', customer_id, false FROM u
    UNION ALL
    SELECT 'retail_orders', order_id, customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM u) FROM o
    UNION ALL
    SELECT 'retail_order_items', order_item_id, product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM p)
    FROM i
    UNION ALL
    SELECT 'retail_products', product_id, category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM c)
    FROM p
    UNION ALL
    SELECT 'retail_categories', category_id,
           parent_category_id IS NOT NULL AND parent_category_id NOT IN (SELECT category_id FROM c)
    FROM c
)
FROM listed
