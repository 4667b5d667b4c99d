WITH RECURSIVE descent AS (
    SELECT category_id, CASE WHEN parent_category_id IS NULL THEN 'rooted' ELSE 'broken' END AS state,
           [category_id] AS path
    FROM retail_categories
    WHERE parent_category_id IS NULL OR parent_category_id NOT IN (SELECT category_id FROM retail_categories)
    UNION ALL
    SELECT c.category_id, state, list_append(path, c.category_id)
    FROM descent d
    JOIN retail_categories c ON c.parent_category_id = d.category_id
),
resolved AS (
    SELECT category_id, coalesce(state, 'loop') AS state, CASE WHEN state = 'rooted' THEN path END AS path
    FROM retail_categories
    LEFT JOIN descent USING (category_id)
)
SELECT category_id, state, path[1] AS root_id, (len(path) - 1)::INT AS depth, path
FROM resolved
