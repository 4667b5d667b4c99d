SELECT practitioner_id, specialty, count(DISTINCT a.appointment_id) AS appointment_count,
       count(DISTINCT a.appointment_id) FILTER (WHERE status = 'completed') AS completed_count,
       count(DISTINCT patient_id) AS patient_count, count(e.appointment_id) AS event_count
FROM clinic_practitioners
LEFT JOIN (SELECT DISTINCT * FROM clinic_appointments) a USING (practitioner_id)
LEFT JOIN (SELECT DISTINCT * FROM clinic_appointment_events) e ON e.appointment_id = a.appointment_id
GROUP BY practitioner_id, specialty
