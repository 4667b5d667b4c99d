WITH lines AS (
    SELECT DISTINCT *, quantity * unit_price::DECIMAL(38, 2) AS amount FROM retail_order_items
),
scopes AS (
    SELECT 'all_lines' AS scope, count(*) AS line_count, sum(amount) AS revenue FROM lines
    UNION ALL
    SELECT 'with_order', count(*), sum(amount) FROM lines WHERE order_id IN (SELECT order_id FROM retail_orders)
    UNION ALL
    SELECT 'with_customer', count(*), sum(amount) FROM lines
    WHERE order_id IN (SELECT order_id FROM retail_orders JOIN retail_customers USING (customer_id))
    UNION ALL
    SELECT 'with_product', count(*), sum(amount) FROM lines WHERE product_id IN (SELECT product_id FROM retail_products)
)
SELECT *, (SELECT coalesce(sum(amount), 0) FROM lines) - coalesce(revenue, 0) AS lost_revenue,
       line_count = (SELECT count(*) FROM lines) AND revenue IS NOT DISTINCT FROM (SELECT sum(amount) FROM lines) AS ok
FROM scopes
