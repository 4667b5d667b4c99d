WITH signups AS (
    SELECT customer_id,
           CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
                THEN try_cast(signup_date AS DATE) END AS signed_up
    FROM retail_customers
),
members AS (
    SELECT *, date_trunc('month', signed_up)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', signed_up)) AS cohort_size
    FROM signups
    WHERE signed_up IS NOT NULL
),
dated AS (
    SELECT DISTINCT order_id, customer_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS ordered
    FROM retail_orders
)
SELECT cohort_month, ((year(ordered) - year(signed_up)) * 12 + month(ordered) - month(signed_up))::INT AS month_offset,
       cohort_size, count(DISTINCT customer_id) AS buyer_count, count(DISTINCT order_id) AS order_count,
       sum(quantity * unit_price::DECIMAL(38, 2)) AS revenue
FROM members
JOIN dated USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM retail_order_items) USING (order_id)
WHERE ordered IS NOT NULL
GROUP BY cohort_month, month_offset, cohort_size
