WITH lines AS (
    SELECT category_id, is_active, quantity,
           i.unit_price::DECIMAL(38, 2) AS billed, p.unit_price::DECIMAL(38, 2) AS listed
    FROM (SELECT DISTINCT * FROM retail_order_items) i
    JOIN retail_products p USING (product_id)
    WHERE quantity IS NOT NULL AND i.unit_price IS NOT NULL AND p.unit_price IS NOT NULL
)
SELECT category_id, count(*) AS line_count, count(*) FILTER (WHERE billed <> listed) AS off_catalogue_lines,
       sum(quantity * billed) AS billed_revenue, sum(quantity * listed) AS catalogue_revenue,
       sum(quantity * (billed - listed)) AS revenue_gap,
       sum(quantity * billed) FILTER (WHERE is_active = 0) AS inactive_revenue
FROM lines
GROUP BY category_id
