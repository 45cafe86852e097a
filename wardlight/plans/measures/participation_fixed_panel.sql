-- uses: calendar_months, calendar_events
SELECT department_id, year_month, active_patients, panel_size,
       active_patients / nullif(panel_size, 0) AS participation_rate
FROM dim_departments,
     calendar_months AS m,
     LATERAL (SELECT count(DISTINCT patient_id) AS active_patients
              FROM calendar_events AS e JOIN dim_patients USING (patient_id)
              WHERE primary_department_id = department_id AND e.year_month = m.year_month),
     LATERAL (SELECT count(*) AS panel_size
              FROM dim_patients WHERE patient_since <= last_day(first_date))
