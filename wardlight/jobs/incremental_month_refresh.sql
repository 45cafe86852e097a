-- uses: calendar_events
WITH loaded AS (
    SELECT *, 1 + (received_at >= '2026-07-01')::INT + (received_at >= '2026-08-01')::INT AS load_no
    FROM calendar_events
)
SELECT year_month,
       count(DISTINCT patient_id) AS active_users,
       count(*) AS portal_events,
       round(avg(session_duration_sec)) AS avg_session_sec,
       first_load,
       max(load_no) AS last_load,
       count(*) FILTER (load_no > first_load) AS added_events
FROM (SELECT *, min(load_no) OVER (PARTITION BY year_month) AS first_load FROM loaded)
GROUP BY year_month, first_load
