WITH measured (metric, actual, expected) AS (
    SELECT 'joined_rows', count(DISTINCT order_item_id), 15 FROM retail_order_items JOIN retail_orders USING (order_id)
    UNION ALL
    SELECT 'revenue', sum(quantity * unit_price::DECIMAL(38, 2)), 6326.40
    FROM (SELECT DISTINCT * FROM retail_order_items)
    UNION ALL
    SELECT 'customers_without_orders', count(*), 1 FROM retail_customers ANTI JOIN retail_orders USING (customer_id)
)
SELECT metric, actual, expected::DECIMAL(38, 2) AS expected, coalesce(actual = expected, false) AS ok
FROM measured
