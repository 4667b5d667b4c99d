SELECT DISTINCT appointment_id, 'scheduled_start' AS event_type, scheduled_at AS event_time
FROM clinic_appointments
UNION ALL
SELECT appointment_id, event_type, event_time
FROM (SELECT DISTINCT * FROM clinic_appointment_events)
