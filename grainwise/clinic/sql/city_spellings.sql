SELECT translate(city, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_city,
       count(*) AS patient_count, count(DISTINCT city) AS spelling_count
FROM clinic_patients
GROUP BY folded_city
