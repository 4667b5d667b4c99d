SELECT patient_id, patient_name, city
FROM clinic_patients
WHERE translate(city, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%zévor_n%'
