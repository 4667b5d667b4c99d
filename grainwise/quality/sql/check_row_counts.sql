WITH counted (table_name, actual, expected) AS (
    SELECT 'retail_categories', count(*), 5 FROM retail_categories
    UNION ALL SELECT 'retail_customers', count(*), 7 FROM retail_customers
    UNION ALL SELECT 'retail_products', count(*), 8 FROM retail_products
    UNION ALL SELECT 'retail_orders', count(*), 8 FROM retail_orders
    UNION ALL SELECT 'retail_order_items', count(*), 15 FROM retail_order_items
    UNION ALL SELECT 'ledger_accounts', count(*), 3 FROM ledger_accounts
    UNION ALL SELECT 'ledger_merchants', count(*), 4 FROM ledger_merchants
    UNION ALL SELECT 'ledger_transactions', count(*), 10 FROM ledger_transactions
    UNION ALL SELECT 'clinic_patients', count(*), 6 FROM clinic_patients
    UNION ALL SELECT 'clinic_practitioners', count(*), 3 FROM clinic_practitioners
    UNION ALL SELECT 'clinic_appointments', count(*), 7 FROM clinic_appointments
    UNION ALL SELECT 'clinic_appointment_events', count(*), 14 FROM clinic_appointment_events
)
SELECT table_name, actual, expected::BIGINT AS expected, actual = expected AS ok
FROM counted
