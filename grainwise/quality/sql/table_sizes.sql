WITH counted (table_name, row_count) AS (
    SELECT 'retail_categories', count(*) FROM retail_categories
    UNION ALL SELECT 'retail_customers', count(*) FROM retail_customers
    UNION ALL SELECT 'retail_products', count(*) FROM retail_products
    UNION ALL SELECT 'retail_orders', count(*) FROM retail_orders
    UNION ALL SELECT 'retail_order_items', count(*) FROM retail_order_items
    UNION ALL SELECT 'ledger_accounts', count(*) FROM ledger_accounts
    UNION ALL SELECT 'ledger_merchants', count(*) FROM ledger_merchants
    UNION ALL SELECT 'ledger_transactions', count(*) FROM ledger_transactions
    UNION ALL SELECT 'clinic_patients', count(*) FROM clinic_patients
    UNION ALL SELECT 'clinic_practitioners', count(*) FROM clinic_practitioners
    UNION ALL SELECT 'clinic_appointments', count(*) FROM clinic_appointments
    UNION ALL SELECT 'clinic_appointment_events', count(*) FROM clinic_appointment_events
)
SELECT * FROM counted
