WITH booked AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(scheduled_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d') AND scheduled_at >= '0001'
             THEN try_strptime(scheduled_at, '%Y-%m-%d %H:%M') END AS starts
    FROM clinic_appointments
)
SELECT appointment_id, year(starts)::INT AS year, quarter(starts)::INT AS quarter, month(starts)::INT AS month,
       day(starts)::INT AS day, hour(starts)::INT AS hour, minute(starts)::INT AS minute,
       dayofyear(starts)::INT AS day_of_year, week(starts)::INT AS iso_week, dayofweek(starts)::INT AS day_of_week,
       epoch(starts)::BIGINT AS epoch_seconds
FROM booked
