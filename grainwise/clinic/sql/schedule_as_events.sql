SELECT DISTINCT appointment_id, 'scheduled_start' AS event_type, scheduled_at AS event_time
FROM clinic_appointments
