WITH buyers AS (
    SELECT customer_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
    FROM (SELECT DISTINCT * FROM retail_orders)
    JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
    GROUP BY customer_id
    HAVING customer_id IS NOT NULL AND revenue IS NOT NULL
),
compared AS (
    SELECT *, (sum(revenue) OVER () * 100)::HUGEINT AS cents, count(*) OVER () AS n FROM buyers
)
SELECT customer_id, revenue,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::DECIMAL(35, 0) * 0.01 AS mean_revenue
FROM compared
WHERE (revenue * 100)::HUGEINT * n > cents
