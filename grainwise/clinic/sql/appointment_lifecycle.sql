WITH booked AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(scheduled_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND scheduled_at >= '0001'
             THEN try_strptime(scheduled_at, '%Y-%m-%d %H:%M') END AS starts
    FROM clinic_appointments
),
logged AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND event_time >= '0001'
             THEN try_strptime(event_time, '%Y-%m-%d %H:%M') END AS happened
    FROM clinic_appointment_events
)
SELECT a.appointment_id, status, count(e.appointment_id) AS event_count,
       min(happened) FILTER (WHERE event_type = 'created') AS created_at,
       min(happened) FILTER (WHERE event_type = 'confirmed') AS confirmed_at,
       min(happened) FILTER (WHERE event_type = 'checked_in') AS checked_in_at,
       min(happened) FILTER (WHERE event_type = 'cancelled') AS cancelled_at,
       min(happened) FILTER (WHERE event_type = 'no_show') AS no_show_at,
       date_diff('minute', created_at, starts) AS lead_minutes
FROM booked a
LEFT JOIN logged e ON e.appointment_id = a.appointment_id
GROUP BY a.appointment_id, status, starts
