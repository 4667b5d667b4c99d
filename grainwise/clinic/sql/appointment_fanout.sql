WITH joined AS (SELECT appointment_id FROM clinic_appointments JOIN clinic_appointment_events USING (appointment_id))
SELECT *
FROM (VALUES
    ('parent_rows', (SELECT count(*) FROM clinic_appointments),
     'Rows of appointments before any join.'),
    ('joined_rows', (SELECT count(*) FROM joined),
     'Rows after the join: this now counts appointment_events.'),
    ('distinct_parents', (SELECT count(DISTINCT appointment_id) FROM joined),
     'Distinct keys after the join: appointments that have a match.')
) AS counts (measure, value, reading)
