-- uses: patient_scores, patient_visits
SELECT patient_id, age, region, insurance_type, chronic_condition_flag, tenure_days,
       events_180d, events_90d, avg_session_sec, distinct_active_days_180d, messages_180d,
       lab_views, telehealth_visits, no_shows,
       coalesce(own_csat, median(own_csat) OVER ()) AS avg_csat,
       days_since_last_active, engagement_score, engagement_tier
FROM patient_scores
JOIN patient_visits USING (patient_id)
LEFT JOIN (SELECT patient_id, avg(csat_score) AS own_csat
           FROM (SELECT DISTINCT * FROM fact_satisfaction_surveys)
           WHERE (survey_date > '2026-08-08') IS NOT TRUE
           GROUP BY ALL) USING (patient_id)
