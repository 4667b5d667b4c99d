-- The retail rows that a load keeps, as common table expressions for other statements to include.
bad_categories AS (
    SELECT category_id FROM retail_categories
    WHERE category_name IS NULL OR parent_category_id NOT IN (SELECT category_id FROM retail_categories)
    UNION
    SELECT c.category_id FROM retail_categories c JOIN bad_categories b ON c.parent_category_id = b.category_id
),
kept_categories AS (
    SELECT * FROM retail_categories WHERE category_id NOT IN (SELECT category_id FROM bad_categories)
),
kept_customers AS (
    SELECT * FROM retail_customers WHERE COLUMNS(* EXCLUDE (email)) IS NOT NULL
),
kept_products AS (
    SELECT * FROM retail_products SEMI JOIN kept_categories USING (category_id) WHERE COLUMNS(*) IS NOT NULL
),
kept_orders AS (
    SELECT DISTINCT * FROM retail_orders SEMI JOIN kept_customers USING (customer_id) WHERE COLUMNS(*) IS NOT NULL
),
kept_order_items AS (
    SELECT DISTINCT * FROM retail_order_items
    SEMI JOIN kept_orders USING (order_id)
    SEMI JOIN kept_products USING (product_id)
    WHERE COLUMNS(*) IS NOT NULL
),
retail_sizes (table_name, offered_rows, distinct_rows, kept_rows, max_key) AS (
    SELECT 'retail_categories', (SELECT count(*) FROM retail_categories),
           (SELECT count(DISTINCT t) FROM retail_categories t), count(*), max(category_id)
    FROM kept_categories
    UNION ALL
    SELECT 'retail_customers', (SELECT count(*) FROM retail_customers),
           (SELECT count(DISTINCT t) FROM retail_customers t), count(*), max(customer_id)
    FROM kept_customers
    UNION ALL
    SELECT 'retail_products', (SELECT count(*) FROM retail_products),
           (SELECT count(DISTINCT t) FROM retail_products t), count(*), max(product_id)
    FROM kept_products
    UNION ALL
    SELECT 'retail_orders', (SELECT count(*) FROM retail_orders),
           (SELECT count(DISTINCT t) FROM retail_orders t), count(*), max(order_id)
    FROM kept_orders
    UNION ALL
    SELECT 'retail_order_items', (SELECT count(*) FROM retail_order_items),
           (SELECT count(DISTINCT t) FROM retail_order_items t), count(*), max(order_item_id)
    FROM kept_order_items
)
