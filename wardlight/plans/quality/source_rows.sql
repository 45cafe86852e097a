-- Every delivered row of the eight source tables as JSON, with its table and key.
SELECT 'dim_departments' AS table_name, department_id AS key_value, to_json(t) AS cells
FROM dim_departments AS t
UNION ALL SELECT 'dim_providers', provider_id, to_json(t) FROM dim_providers AS t
UNION ALL SELECT 'dim_patients', patient_id, to_json(t) FROM dim_patients AS t
UNION ALL SELECT 'dim_campaigns', campaign_id, to_json(t) FROM dim_campaigns AS t
UNION ALL SELECT 'fact_portal_engagement', event_id, to_json(t) FROM fact_portal_engagement AS t
UNION ALL SELECT 'fact_encounters', encounter_id, to_json(t) FROM fact_encounters AS t
UNION ALL SELECT 'fact_satisfaction_surveys', survey_id, to_json(t)
FROM fact_satisfaction_surveys AS t
UNION ALL SELECT 'fact_campaign_responses', response_id, to_json(t)
FROM fact_campaign_responses AS t
