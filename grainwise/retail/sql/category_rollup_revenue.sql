WITH RECURSIVE subtree AS (
    SELECT category_id, category_id AS member FROM retail_categories
    UNION
    SELECT s.category_id, c.category_id FROM subtree s JOIN retail_categories c ON c.parent_category_id = s.member
),
own AS (
    SELECT category_id AS member, sum(quantity * i.unit_price::DECIMAL(38, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM retail_order_items) i
    JOIN retail_products USING (product_id)
    GROUP BY category_id
)
SELECT category_id, count(*) AS subtree_size, sum(revenue) FILTER (WHERE member = category_id) AS own_revenue,
       sum(revenue) AS total_revenue
FROM subtree
LEFT JOIN own USING (member)
GROUP BY category_id
