SELECT appointment_id, event_id, event_type, event_time, patient_id, practitioner_id
FROM (SELECT DISTINCT * FROM clinic_appointment_events)
JOIN (SELECT DISTINCT * FROM clinic_appointments) USING (appointment_id)
