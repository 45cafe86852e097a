-- uses: calendar_months, department_engagement
SELECT department_name,
       year_month,
       coalesce(cells.total_events, 0) AS total_events,
       coalesce(cells.active_patients, 0) AS active_patients,
       hundredths / 100 AS events_per_patient,
       round(6 * hundredths / max(hundredths) OVER ())::INT AS heat_step
FROM (SELECT DISTINCT department_name, year_month FROM dim_departments, calendar_months)
LEFT JOIN (SELECT *, round(100 * total_events / active_patients) AS hundredths
           FROM department_engagement) AS cells USING (department_name, year_month)
