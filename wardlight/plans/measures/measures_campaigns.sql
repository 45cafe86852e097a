SELECT channel, target_segment, insurance_type,
       count(DISTINCT response_id) AS campaign_touches,
       count(DISTINCT response_id) FILTER (engaged_flag) AS campaign_engaged,
       campaign_engaged / campaign_touches AS engagement_rate
FROM fact_campaign_responses
LEFT JOIN dim_campaigns USING (campaign_id)
LEFT JOIN dim_patients USING (patient_id)
GROUP BY 1, 2, 3
