SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_date,
       status, channel
FROM retail_orders
