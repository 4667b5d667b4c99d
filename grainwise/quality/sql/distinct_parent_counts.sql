WITH counted (table_name, column_name, distinct_parents) AS (
    SELECT 'retail_categories', 'parent_category_id', count(DISTINCT parent_category_id) FROM retail_categories
    UNION ALL
    SELECT 'retail_products', 'category_id', count(DISTINCT category_id) FROM retail_products
    UNION ALL
    SELECT 'retail_orders', 'customer_id', count(DISTINCT customer_id) FROM retail_orders
    UNION ALL
    SELECT 'retail_order_items', 'order_id', count(DISTINCT order_id) FROM retail_order_items
    UNION ALL
    SELECT 'retail_order_items', 'product_id', count(DISTINCT product_id) FROM retail_order_items
    UNION ALL
    SELECT 'ledger_transactions', 'account_id', count(DISTINCT account_id) FROM ledger_transactions
    UNION ALL
    SELECT 'ledger_transactions', 'merchant_id', count(DISTINCT merchant_id) FROM ledger_transactions
    UNION ALL
    SELECT 'clinic_appointments', 'patient_id', count(DISTINCT patient_id) FROM clinic_appointments
    UNION ALL
    SELECT 'clinic_appointments', 'practitioner_id', count(DISTINCT practitioner_id) FROM clinic_appointments
    UNION ALL
    SELECT 'clinic_appointment_events', 'appointment_id', count(DISTINCT appointment_id) FROM clinic_appointment_events
)
SELECT * FROM counted
