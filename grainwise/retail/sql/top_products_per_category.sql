WITH sales AS (
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM retail_order_items)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id
)
SELECT category_id, category_name,
       (row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, product_name, revenue
FROM sales
JOIN retail_products USING (product_id)
JOIN retail_categories USING (category_id)
QUALIFY position <= 3
