SELECT patient_id, city,
       row_number() OVER (ORDER BY city ASC NULLS LAST, patient_id) AS asc_nulls_last,
       row_number() OVER (ORDER BY city DESC NULLS FIRST, patient_id) AS desc_nulls_first,
       row_number() OVER (ORDER BY city ASC NULLS FIRST, patient_id) AS asc_nulls_first,
       row_number() OVER (ORDER BY city DESC NULLS LAST, patient_id) AS desc_nulls_last
FROM clinic_patients
