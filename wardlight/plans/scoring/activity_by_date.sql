-- Activity features at every month end and at the earlier refresh date, each from all events.
-- uses: calendar_months
WITH population AS (
    SELECT as_of_date, patient_id, (as_of_date - portal_signup_date)::INT AS tenure_days
    FROM (SELECT last_date AS as_of_date FROM calendar_months UNION SELECT DATE '2026-07-09')
    JOIN dim_patients ON portal_enrolled AND (portal_signup_date > as_of_date) IS NOT TRUE
)
SELECT p.*,
       count(event_type) FILTER (event_date >= as_of_date - 180) AS events_180d,
       count(event_type) FILTER (event_date >= as_of_date - 90) AS events_90d,
       coalesce(avg(session_duration_sec) FILTER (event_date >= as_of_date - 180), 0)
           AS avg_session_sec,
       count(DISTINCT event_date) FILTER (event_date >= as_of_date - 180)
           AS distinct_active_days_180d,
       count(*) FILTER (event_type = 'message_sent') AS messages_180d,
       count(*) FILTER (event_type = 'lab_result_viewed') AS lab_views,
       coalesce(as_of_date - max(event_date), tenure_days)::INT AS days_since_last_active
FROM population AS p
LEFT JOIN (SELECT DISTINCT * FROM fact_portal_engagement) AS e
       ON e.patient_id = p.patient_id AND coalesce(event_date, '-infinity') <= as_of_date
GROUP BY as_of_date, p.patient_id, tenure_days
