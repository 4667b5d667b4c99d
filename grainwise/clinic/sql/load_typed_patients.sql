SELECT patient_id, patient_name, try_cast(p.birth_year AS INT) AS birth_year, city, risk_level
FROM clinic_patients p
WHERE p.birth_year IS NULL
   OR regexp_full_match(p.birth_year, ' *[+-]?\d+ *') AND try_cast(p.birth_year AS INT) IS NOT NULL
