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
SELECT event_id, appointment_id, event_type, date_diff('minute', happened, starts) AS minutes_before,
       starts - INTERVAL 1 DAY AS notice_deadline, happened <= notice_deadline AS in_time
FROM logged
JOIN booked USING (appointment_id)
