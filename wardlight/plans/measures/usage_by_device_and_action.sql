-- uses: calendar_events
SELECT device_type, event_type, is_weekend,
       count(*) AS portal_events,
       count(DISTINCT patient_id) AS active_patients,
       avg(session_duration_sec) AS avg_session_sec,
       count(*) / sum(count(*)) OVER (PARTITION BY device_type) AS device_share
FROM calendar_events
GROUP BY 1, 2, 3
