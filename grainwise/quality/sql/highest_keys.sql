WITH highest (table_name, max_key) AS (
    SELECT 'retail_categories', max(category_id) FROM retail_categories
    UNION ALL SELECT 'retail_customers', max(customer_id) FROM retail_customers
    UNION ALL SELECT 'retail_products', max(product_id) FROM retail_products
    UNION ALL SELECT 'retail_orders', max(order_id) FROM retail_orders
    UNION ALL SELECT 'retail_order_items', max(order_item_id) FROM retail_order_items
    UNION ALL SELECT 'ledger_accounts', max(account_id) FROM ledger_accounts
    UNION ALL SELECT 'ledger_merchants', max(merchant_id) FROM ledger_merchants
    UNION ALL SELECT 'ledger_transactions', max(transaction_id) FROM ledger_transactions
    UNION ALL SELECT 'clinic_patients', max(patient_id) FROM clinic_patients
    UNION ALL SELECT 'clinic_practitioners', max(practitioner_id) FROM clinic_practitioners
    UNION ALL SELECT 'clinic_appointments', max(appointment_id) FROM clinic_appointments
    UNION ALL SELECT 'clinic_appointment_events', max(event_id) FROM clinic_appointment_events
)
SELECT *, coalesce(max_key, 0) + 1 AS next_key
FROM highest
