WITH logged AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND event_time >= '0001'
             THEN try_strptime(event_time, '%Y-%m-%d %H:%M') END AS happened
    FROM clinic_appointment_events
),
closing AS (
    SELECT appointment_id, happened, replace(event_type, 'checked_in', 'completed') AS implied
    FROM logged
    WHERE happened IS NOT NULL AND event_type IN ('checked_in', 'cancelled', 'no_show')
    QUALIFY row_number() OVER (
        PARTITION BY appointment_id
        ORDER BY happened DESC, list_position(['checked_in', 'cancelled', 'no_show'], event_type)
    ) = 1
)
SELECT DISTINCT appointment_id, status, coalesce(implied, 'scheduled') AS implied_status, happened AS closed_at
FROM clinic_appointments
LEFT JOIN closing USING (appointment_id)
WHERE status IS DISTINCT FROM implied_status
