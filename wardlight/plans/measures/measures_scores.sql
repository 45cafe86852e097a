-- uses: patient_scores
SELECT primary_department_id, insurance_type,
       count(*) AS scored_patients,
       avg(engagement_score) AS avg_engagement_score,
       count(*) FILTER (engagement_tier = 'High') AS high_patients,
       high_patients / scored_patients AS high_share
FROM patient_scores
GROUP BY 1, 2
