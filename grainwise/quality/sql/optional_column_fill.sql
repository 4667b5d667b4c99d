WITH counted (table_name, column_name, row_count, filled_count) AS (
    SELECT 'retail_categories', 'parent_category_id', count(*), count(parent_category_id) FROM retail_categories
    UNION ALL SELECT 'retail_customers', 'email', count(*), count(email) FROM retail_customers
    UNION ALL SELECT 'ledger_transactions', 'merchant_id', count(*), count(merchant_id) FROM ledger_transactions
    UNION ALL SELECT 'clinic_patients', 'birth_year', count(*), count(birth_year) FROM clinic_patients
    UNION ALL SELECT 'clinic_patients', 'city', count(*), count(city) FROM clinic_patients
    UNION ALL SELECT 'clinic_patients', 'risk_level', count(*), count(risk_level) FROM clinic_patients
    UNION ALL SELECT 'clinic_appointment_events', 'actor', count(*), count(actor) FROM clinic_appointment_events
)
SELECT * FROM counted
