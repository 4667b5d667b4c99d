WITH texts (table_name, column_name, row_key, raw_value, holds) AS (
    SELECT 'retail_customers', 'signup_date', customer_id, signup_date, 'date' FROM retail_customers
    UNION ALL
    SELECT 'retail_orders', 'order_date', order_id, order_date, 'date' FROM retail_orders
    UNION ALL
    SELECT 'ledger_accounts', 'opened_at', account_id, opened_at, 'date' FROM ledger_accounts
    UNION ALL
    SELECT 'ledger_transactions', 'transaction_date', transaction_id, transaction_date, 'date' FROM ledger_transactions
    UNION ALL
    SELECT 'clinic_patients', 'birth_year', patient_id, birth_year, 'int' FROM clinic_patients
    UNION ALL
    SELECT 'clinic_appointments', 'scheduled_at', appointment_id, scheduled_at, 'time' FROM clinic_appointments
    UNION ALL
    SELECT 'clinic_appointment_events', 'event_time', event_id, event_time, 'time' FROM clinic_appointment_events
)
SELECT table_name, column_name, row_key, raw_value, count(*) AS row_count
FROM texts
WHERE raw_value IS NOT NULL AND NOT CASE holds
    WHEN 'date' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
                     AND raw_value >= '0001' AND try_cast(raw_value AS DATE) IS NOT NULL
    WHEN 'time' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d')
                     AND raw_value >= '0001' AND try_strptime(raw_value, '%Y-%m-%d %H:%M') IS NOT NULL
    ELSE regexp_full_match(raw_value, ' *[+-]?\d+ *') AND try_cast(raw_value AS INT) IS NOT NULL
END
GROUP BY ALL
