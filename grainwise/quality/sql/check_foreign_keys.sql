WITH unmatched (table_name, column_name, row_key, missing_id) AS (
    SELECT 'retail_categories', 'parent_category_id', c.category_id, c.parent_category_id
    FROM retail_categories c ANTI JOIN retail_categories p ON p.category_id = c.parent_category_id
    UNION ALL
    SELECT 'retail_products', 'category_id', c.product_id, c.category_id
    FROM retail_products c ANTI JOIN retail_categories p ON p.category_id = c.category_id
    UNION ALL
    SELECT 'retail_orders', 'customer_id', c.order_id, c.customer_id
    FROM retail_orders c ANTI JOIN retail_customers p ON p.customer_id = c.customer_id
    UNION ALL
    SELECT 'retail_order_items', 'order_id', c.order_item_id, c.order_id
    FROM retail_order_items c ANTI JOIN retail_orders p ON p.order_id = c.order_id
    UNION ALL
    SELECT 'retail_order_items', 'product_id', c.order_item_id, c.product_id
    FROM retail_order_items c ANTI JOIN retail_products p ON p.product_id = c.product_id
    UNION ALL
    SELECT 'ledger_transactions', 'account_id', c.transaction_id, c.account_id
    FROM ledger_transactions c ANTI JOIN ledger_accounts p ON p.account_id = c.account_id
    UNION ALL
    SELECT 'ledger_transactions', 'merchant_id', c.transaction_id, c.merchant_id
    FROM ledger_transactions c ANTI JOIN ledger_merchants p ON p.merchant_id = c.merchant_id
    UNION ALL
    SELECT 'clinic_appointments', 'patient_id', c.appointment_id, c.patient_id
    FROM clinic_appointments c ANTI JOIN clinic_patients p ON p.patient_id = c.patient_id
    UNION ALL
    SELECT 'clinic_appointments', 'practitioner_id', c.appointment_id, c.practitioner_id
    FROM clinic_appointments c ANTI JOIN clinic_practitioners p ON p.practitioner_id = c.practitioner_id
    UNION ALL
    SELECT 'clinic_appointment_events', 'appointment_id', c.event_id, c.appointment_id
    FROM clinic_appointment_events c ANTI JOIN clinic_appointments p ON p.appointment_id = c.appointment_id
)
SELECT *, count(*) AS row_count
FROM unmatched
WHERE missing_id IS NOT NULL
GROUP BY ALL
