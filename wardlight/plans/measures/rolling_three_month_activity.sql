-- uses: calendar_months, calendar_events
SELECT m.year_month,
       count(DISTINCT event_date) FILTER (in_window) AS active_days,
       count(DISTINCT (event_date, patient_id)) FILTER (in_window) / nullif(active_days, 0)
           AS avg_daily_active,
       count(DISTINCT patient_id) FILTER (in_window) AS window_patients,
       count(DISTINCT (e.year_month, patient_id)) FILTER (in_months)
           / nullif(count(DISTINCT e.year_month) FILTER (in_months), 0) AS avg_monthly_active
FROM calendar_months AS m
LEFT JOIN (FROM calendar_events WHERE patient_id IS NOT NULL) AS e
       ON event_date <= last_date,
     LATERAL (SELECT event_date >= last_date + 1 - INTERVAL 3 MONTH AS in_window,
                     event_date >= first_date - INTERVAL 2 MONTH AS in_months)
GROUP BY 1
