WITH keyed (table_name, key_value, content) AS (
    SELECT 'retail_categories', category_id, to_json(t) FROM retail_categories t
    UNION ALL SELECT 'retail_customers', customer_id, to_json(t) FROM retail_customers t
    UNION ALL SELECT 'retail_products', product_id, to_json(t) FROM retail_products t
    UNION ALL SELECT 'retail_orders', order_id, to_json(t) FROM retail_orders t
    UNION ALL SELECT 'retail_order_items', order_item_id, to_json(t) FROM retail_order_items t
    UNION ALL SELECT 'ledger_accounts', account_id, to_json(t) FROM ledger_accounts t
    UNION ALL SELECT 'ledger_merchants', merchant_id, to_json(t) FROM ledger_merchants t
    UNION ALL SELECT 'ledger_transactions', transaction_id, to_json(t) FROM ledger_transactions t
    UNION ALL SELECT 'clinic_patients', patient_id, to_json(t) FROM clinic_patients t
    UNION ALL SELECT 'clinic_practitioners', practitioner_id, to_json(t) FROM clinic_practitioners t
    UNION ALL SELECT 'clinic_appointments', appointment_id, to_json(t) FROM clinic_appointments t
    UNION ALL SELECT 'clinic_appointment_events', event_id, to_json(t) FROM clinic_appointment_events t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
