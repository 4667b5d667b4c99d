WITH
-- include kept_clinic
SELECT table_name AS metric, kept_rows AS value FROM clinic_sizes
UNION ALL SELECT 'rejected_rows', sum(distinct_rows - kept_rows)::BIGINT FROM clinic_sizes
UNION ALL SELECT 'null_birth_year', count(*) FROM kept_patients WHERE birth_year IS NULL
UNION ALL SELECT 'null_city', count(*) FROM kept_patients WHERE city IS NULL
UNION ALL SELECT 'null_risk_level', count(*) FROM kept_patients WHERE risk_level IS NULL
UNION ALL SELECT 'null_actor', count(*) FROM kept_appointment_events WHERE actor IS NULL
