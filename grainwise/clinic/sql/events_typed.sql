SELECT event_id, appointment_id, event_type,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND event_time >= '0001'
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M') END AS event_time,
       actor
FROM clinic_appointment_events
