-- The clinic rows that a load keeps, as common table expressions for other statements to include.
kept_patients AS (
    SELECT * FROM clinic_patients
    WHERE patient_name IS NOT NULL
      AND (birth_year IS NULL
           OR regexp_full_match(birth_year, ' *[+-]?\d+ *') AND try_cast(birth_year AS INT) IS NOT NULL)
),
kept_practitioners AS (
    SELECT * FROM clinic_practitioners WHERE COLUMNS(*) IS NOT NULL
),
kept_appointments AS (
    SELECT DISTINCT * FROM clinic_appointments
    SEMI JOIN kept_patients USING (patient_id)
    SEMI JOIN kept_practitioners USING (practitioner_id)
    WHERE COLUMNS(*) IS NOT NULL
),
kept_appointment_events AS (
    SELECT *
    FROM (FROM (SELECT DISTINCT * FROM clinic_appointment_events) QUALIFY count(*) OVER (PARTITION BY event_id) = 1)
    SEMI JOIN kept_appointments USING (appointment_id)
    WHERE COLUMNS(* EXCLUDE (actor)) IS NOT NULL
),
clinic_sizes (table_name, offered_rows, distinct_rows, kept_rows, max_key) AS (
    SELECT 'clinic_patients', (SELECT count(*) FROM clinic_patients),
           (SELECT count(DISTINCT t) FROM clinic_patients t), count(*), max(patient_id)
    FROM kept_patients
    UNION ALL
    SELECT 'clinic_practitioners', (SELECT count(*) FROM clinic_practitioners),
           (SELECT count(DISTINCT t) FROM clinic_practitioners t), count(*), max(practitioner_id)
    FROM kept_practitioners
    UNION ALL
    SELECT 'clinic_appointments', (SELECT count(*) FROM clinic_appointments),
           (SELECT count(DISTINCT t) FROM clinic_appointments t), count(*), max(appointment_id)
    FROM kept_appointments
    UNION ALL
    SELECT 'clinic_appointment_events', (SELECT count(*) FROM clinic_appointment_events),
           (SELECT count(DISTINCT t) FROM clinic_appointment_events t), count(*), max(event_id)
    FROM kept_appointment_events
)
