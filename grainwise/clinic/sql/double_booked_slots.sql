SELECT practitioner_id, try_strptime(a.scheduled_at, '%Y-%m-%d %H:%M') AS scheduled_at,
       count(DISTINCT appointment_id) AS appointment_count, min(appointment_id) AS first_appointment_id
FROM clinic_appointments a
WHERE practitioner_id IS NOT NULL AND status IS DISTINCT FROM 'cancelled'
  AND regexp_full_match(a.scheduled_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND a.scheduled_at >= '0001'
  AND try_strptime(a.scheduled_at, '%Y-%m-%d %H:%M') IS NOT NULL
GROUP BY practitioner_id, a.scheduled_at
HAVING appointment_count > 1
