WITH RECURSIVE
-- include kept_retail
SELECT metric, value::DECIMAL(38, 2) AS value
FROM (
    SELECT table_name AS metric, kept_rows AS value FROM retail_sizes
    UNION ALL SELECT 'rejected_rows', sum(distinct_rows - kept_rows)::BIGINT FROM retail_sizes
    UNION ALL SELECT 'joined_rows', count(*) FROM kept_orders JOIN kept_order_items USING (order_id)
    UNION ALL SELECT 'revenue', sum(quantity * unit_price::DECIMAL(38, 2)) FROM kept_order_items
    UNION ALL SELECT 'customers_without_orders', count(*) FROM kept_customers ANTI JOIN kept_orders USING (customer_id)
    UNION ALL SELECT 'products_never_ordered', count(*) FROM kept_products ANTI JOIN kept_order_items USING (product_id)
)
