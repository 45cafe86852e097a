-- uses: calendar_days
SELECT DISTINCT *,
       CASE WHEN nps_score >= 9 THEN 100 WHEN nps_score <= 6 THEN -100 ELSE 0 END AS vote
FROM fact_satisfaction_surveys JOIN calendar_days ON survey_date = date_key
