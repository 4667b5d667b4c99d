WITH events AS (SELECT DISTINCT * FROM clinic_appointment_events),
stored AS (SELECT count(event_id) AS n, coalesce(max(event_id), 0) AS highest FROM events),
offered AS (
    SELECT * EXCLUDE (event_id),
           CASE WHEN appointment_id IS NULL OR event_type IS NULL OR event_time IS NULL THEN 'missing_value'
                WHEN appointment_id NOT IN (SELECT appointment_id FROM clinic_appointments) THEN 'orphan'
                ELSE 'inserted' END AS outcome
    FROM events WHERE event_id IS NULL
)
SELECT IF(outcome = 'inserted', highest + row_number() OVER numbering, NULL) AS event_id, offered.*,
       n + count(*) FILTER (outcome = 'inserted') OVER () AS stored_rows,
       highest + count(*) FILTER (outcome = 'inserted') OVER () + 1 AS next_key
FROM offered, stored
WINDOW numbering AS (PARTITION BY outcome ORDER BY event_time, appointment_id, event_type, actor NULLS LAST)
