SELECT *
FROM retail_customers
ANTI JOIN retail_orders USING (customer_id)
