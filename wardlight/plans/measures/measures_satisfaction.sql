-- uses: calendar_surveys
SELECT quarter, primary_department_id,
       count(*) AS survey_responses,
       count(*) FILTER (vote > 0) AS promoters,
       count(*) FILTER (vote < 0) AS detractors,
       avg(vote) AS nps,
       CASE WHEN nps < 0 THEN 'Needs Attention' WHEN nps < 30 THEN 'Improving' ELSE 'Strong' END
           AS nps_category,
       avg(csat_score) AS avg_csat
FROM calendar_surveys LEFT JOIN dim_patients USING (patient_id)
GROUP BY 1, 2
