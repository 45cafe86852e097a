SELECT patient_id,
       min(event_date) AS first_active,
       max(event_date) AS last_active,
       count(DISTINCT event_date) AS active_days,
       count(*) FILTER (gap > 60) AS comebacks,
       (DATE '2026-08-08' - last_active)::INT AS days_since_last_active,
       days_since_last_active >= 60 AS is_silent
FROM (SELECT *,
             event_date - lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date) AS gap
      FROM fact_portal_engagement
      WHERE patient_id IS NOT NULL AND event_date <= '2026-08-08')
GROUP BY 1
