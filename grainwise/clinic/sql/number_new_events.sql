WITH logged AS (SELECT DISTINCT * FROM clinic_appointment_events)
SELECT *, false AS is_new FROM logged WHERE event_id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(event_id), 0) FROM logged) + row_number() OVER (
           ORDER BY event_time NULLS LAST, appointment_id NULLS LAST, event_type NULLS LAST, actor NULLS LAST
       ),
       appointment_id, event_type, event_time, actor, true
FROM logged
WHERE event_id IS NULL
