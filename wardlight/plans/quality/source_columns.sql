SELECT table_name, column_name, ordinal_position
FROM information_schema.columns
WHERE table_name IN ('dim_departments', 'dim_providers', 'dim_patients', 'dim_campaigns',
                     'fact_portal_engagement', 'fact_encounters', 'fact_satisfaction_surveys',
                     'fact_campaign_responses')
