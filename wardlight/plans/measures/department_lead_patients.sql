-- uses: department_grants, patient_scores
SELECT user_principal, patient_id, primary_department_id, engagement_score, engagement_tier
FROM department_grants JOIN patient_scores ON primary_department_id = department_id
