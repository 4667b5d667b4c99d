WITH joined AS (SELECT order_id FROM retail_orders JOIN retail_order_items USING (order_id))
SELECT *
FROM (VALUES
    ('parent_rows', (SELECT count(*) FROM retail_orders),
     'Rows of orders before any join.'),
    ('joined_rows', (SELECT count(*) FROM joined),
     'Rows after the join: this now counts order_items.'),
    ('distinct_parents', (SELECT count(DISTINCT order_id) FROM joined),
     'Distinct keys after the join: orders that have a match.')
) AS counts (measure, value, reading)
