WITH details (table_name, column_name, row_key, person_name, detail) AS (
    SELECT 'retail_customers', 'email', customer_id, customer_name, email FROM retail_customers
    UNION ALL SELECT 'clinic_patients', 'birth_year', patient_id, patient_name, birth_year FROM clinic_patients
    UNION ALL SELECT 'clinic_patients', 'city', patient_id, patient_name, city FROM clinic_patients
    UNION ALL SELECT 'clinic_patients', 'risk_level', patient_id, patient_name, risk_level FROM clinic_patients
)
SELECT * EXCLUDE (detail)
FROM details
WHERE detail IS NULL
