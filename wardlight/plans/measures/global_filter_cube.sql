-- uses: calendar_events
SELECT year_month,
       grouping(region, primary_department_id, insurance_type)::INT AS open_filters,
       region, primary_department_id, insurance_type,
       count(DISTINCT patient_id) AS active_patients,
       count(*) AS portal_events,
       avg(session_duration_sec) AS avg_session_sec
FROM calendar_events JOIN dim_patients USING (patient_id)
GROUP BY year_month, CUBE (region, primary_department_id, insurance_type)
