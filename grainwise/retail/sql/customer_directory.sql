SELECT customer_id, customer_name, row_number() OVER (ORDER BY customer_name NULLS LAST, customer_id) AS position
FROM retail_customers
