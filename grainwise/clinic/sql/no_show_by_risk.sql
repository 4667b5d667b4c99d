SELECT risk_level, count(DISTINCT patient_id) AS patient_count, count(appointment_id) AS appointment_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'no_show') AS no_show_count,
       no_show_count / nullif(no_show_count + completed_count, 0) AS no_show_rate
FROM clinic_patients
LEFT JOIN (SELECT DISTINCT * FROM clinic_appointments) USING (patient_id)
GROUP BY risk_level
