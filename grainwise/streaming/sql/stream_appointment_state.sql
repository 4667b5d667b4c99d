WITH logged AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND event_time >= '0001'
             THEN try_strptime(event_time, '%Y-%m-%d %H:%M') END AS happened
    FROM clinic_appointment_events
)
SELECT appointment_id, count(*) AS event_count, min(happened) AS first_time, max(happened) AS last_time,
       first(event_type ORDER BY happened DESC, event_id DESC NULLS LAST, event_type DESC) AS last_event_type
FROM logged
WHERE appointment_id IS NOT NULL AND event_type IS NOT NULL AND happened IS NOT NULL
GROUP BY appointment_id
