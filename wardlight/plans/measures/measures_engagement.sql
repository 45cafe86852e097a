-- uses: calendar_events
SELECT *, active_patients / nullif(all_patients, 0) AS participation_rate
FROM (SELECT year_month, region, insurance_type,
             count(DISTINCT patient_id) AS active_patients,
             count(*) AS portal_events,
             avg(session_duration_sec) AS avg_session_sec
      FROM calendar_events LEFT JOIN dim_patients USING (patient_id)
      GROUP BY ALL) AS cell,
     LATERAL (SELECT count(*) AS all_patients,
                     count(*) FILTER (portal_enrolled) AS enrolled_patients
              FROM dim_patients AS p
              WHERE p.region IS NOT DISTINCT FROM cell.region
                AND p.insurance_type IS NOT DISTINCT FROM cell.insurance_type)
