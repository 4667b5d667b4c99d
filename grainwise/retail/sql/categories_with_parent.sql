SELECT c.*, p.category_name AS parent_name, c.parent_category_id IS NULL AS is_root
FROM retail_categories c
LEFT JOIN retail_categories p ON p.category_id = c.parent_category_id
