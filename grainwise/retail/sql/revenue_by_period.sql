WITH dated AS (
    SELECT order_id, unnest(['day', 'week', 'month', 'quarter', 'year']) AS unit,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS ordered
    FROM (SELECT DISTINCT * FROM retail_orders)
)
SELECT unit, date_trunc(unit, ordered)::DATE AS bucket_start, count(DISTINCT order_id) AS order_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM dated
LEFT JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
GROUP BY unit, bucket_start
