-- uses: calendar_events
SELECT event_date,
       count(*) FILTER (NOT late) AS portal_events,
       count(DISTINCT patient_id) FILTER (NOT late) AS active_patients,
       avg(session_duration_sec) FILTER (NOT late) AS avg_session_sec,
       count(*) FILTER (late) AS late_events
FROM (SELECT *, received_at::DATE - event_date > 7 AS late FROM calendar_events)
GROUP BY ALL
