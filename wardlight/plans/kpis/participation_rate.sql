-- uses: calendar_months, calendar_events
SELECT year_month,
       panel AS panel_size,
       users AS participating_patients,
       round((100 * users / panel)::DECIMAL(30, 10), 1)::DOUBLE AS participation_rate_pct,
       chronic AS chronic_participants
FROM calendar_months AS m,
     LATERAL (SELECT count(*) AS panel FROM dim_patients WHERE patient_since <= last_date),
     LATERAL (SELECT count(DISTINCT patient_id) AS users,
                     count(DISTINCT patient_id) FILTER (chronic_condition_flag = 1) AS chronic
              FROM calendar_events AS e LEFT JOIN dim_patients USING (patient_id)
              WHERE e.year_month = m.year_month)
WHERE panel > 0
ORDER BY year_month
