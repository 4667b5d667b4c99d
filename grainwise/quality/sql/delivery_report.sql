WITH sizes (table_name, distinct_rows, all_rows) AS (
    SELECT 'retail_categories', count(DISTINCT t), count(*) FROM retail_categories t
    UNION ALL
    SELECT 'retail_customers', count(DISTINCT t), count(*) FROM retail_customers t
    UNION ALL
    SELECT 'retail_products', count(DISTINCT t), count(*) FROM retail_products t
    UNION ALL
    SELECT 'retail_orders', count(DISTINCT t), count(*) FROM retail_orders t
    UNION ALL
    SELECT 'retail_order_items', count(DISTINCT t), count(*) FROM retail_order_items t
    UNION ALL
    SELECT 'ledger_accounts', count(DISTINCT t), count(*) FROM ledger_accounts t
    UNION ALL
    SELECT 'ledger_merchants', count(DISTINCT t), count(*) FROM ledger_merchants t
    UNION ALL
    SELECT 'ledger_transactions', count(DISTINCT t), count(*) FROM ledger_transactions t
    UNION ALL
    SELECT 'clinic_patients', count(DISTINCT t), count(*) FROM clinic_patients t
    UNION ALL
    SELECT 'clinic_practitioners', count(DISTINCT t), count(*) FROM clinic_practitioners t
    UNION ALL
    SELECT 'clinic_appointments', count(DISTINCT t), count(*) FROM clinic_appointments t
    UNION ALL
    SELECT 'clinic_appointment_events', count(DISTINCT t), count(*) FROM clinic_appointment_events t
),
settled AS (SELECT DISTINCT * FROM ledger_transactions WHERE status = 'completed'),
figures (table_name, metric, value) AS (
    SELECT table_name, 'rows', distinct_rows FROM sizes
    UNION ALL
    SELECT table_name, 'repeats', all_rows - distinct_rows FROM sizes
    UNION ALL
    SELECT 'retail_categories', 'null_parent_category_id', count(DISTINCT t)
    FROM retail_categories t WHERE parent_category_id IS NULL
    UNION ALL
    SELECT 'retail_customers', 'null_email', count(DISTINCT t)
    FROM retail_customers t WHERE email IS NULL
    UNION ALL
    SELECT 'ledger_transactions', 'null_merchant_id', count(DISTINCT t)
    FROM ledger_transactions t WHERE merchant_id IS NULL
    UNION ALL
    SELECT 'clinic_patients', 'null_birth_year', count(DISTINCT t)
    FROM clinic_patients t WHERE birth_year IS NULL
    UNION ALL
    SELECT 'clinic_patients', 'null_city', count(DISTINCT t)
    FROM clinic_patients t WHERE city IS NULL
    UNION ALL
    SELECT 'clinic_patients', 'null_risk_level', count(DISTINCT t)
    FROM clinic_patients t WHERE risk_level IS NULL
    UNION ALL
    SELECT 'clinic_appointment_events', 'null_actor', count(DISTINCT t)
    FROM clinic_appointment_events t WHERE actor IS NULL
    UNION ALL
    SELECT 'retail_order_items', 'revenue', sum(quantity * unit_price::DECIMAL(38, 2))
    FROM (SELECT DISTINCT * FROM retail_order_items)
    UNION ALL
    SELECT 'ledger_transactions', 'credits', sum(amount) FROM settled WHERE amount > 0
    UNION ALL
    SELECT 'ledger_transactions', 'debits', sum(amount) FROM settled WHERE amount < 0
    UNION ALL
    SELECT 'ledger_transactions', 'net', sum(amount) FROM settled
)
SELECT table_name, metric, value::DECIMAL(38, 2) AS value
FROM figures
