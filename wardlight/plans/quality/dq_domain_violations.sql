SELECT table_name, column_name, bad_value, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'fact_encounters', 'encounter_type', encounter_type, encounter_id
    FROM fact_encounters
    WHERE encounter_type NOT IN ('In-Person Visit', 'Telehealth', 'Lab Work', 'Portal Message')
    UNION ALL
    SELECT 'fact_encounters', 'status', status, encounter_id
    FROM fact_encounters
    WHERE status NOT IN ('Completed', 'No-Show', 'Cancelled')
    UNION ALL
    SELECT 'fact_portal_engagement', 'event_type', event_type, event_id
    FROM fact_portal_engagement
    WHERE event_type NOT IN ('login', 'message_sent', 'appointment_scheduled', 'lab_result_viewed',
                             'prescription_refill', 'survey_completed', 'education_content_viewed',
                             'billing_viewed')
    UNION ALL
    SELECT 'fact_satisfaction_surveys', 'nps_score', nps_score::TEXT, survey_id
    FROM fact_satisfaction_surveys
    WHERE nps_score NOT BETWEEN 0 AND 10
    UNION ALL
    SELECT 'fact_satisfaction_surveys', 'csat_score', printf('%.1f', csat_score::DOUBLE), survey_id
    FROM fact_satisfaction_surveys
    WHERE csat_score NOT BETWEEN 1 AND 5
) AS offenders(table_name, column_name, bad_value, id)
GROUP BY ALL
