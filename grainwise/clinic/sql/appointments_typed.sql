SELECT appointment_id, patient_id, practitioner_id,
       CASE WHEN regexp_full_match(scheduled_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND scheduled_at >= '0001'
            THEN try_strptime(scheduled_at, '%Y-%m-%d %H:%M') END AS scheduled_at,
       status, appointment_type
FROM clinic_appointments
