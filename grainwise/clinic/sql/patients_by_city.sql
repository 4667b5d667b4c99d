SELECT patient_id, patient_name, city
FROM clinic_patients
WHERE city LIKE '%zévor_n%'
