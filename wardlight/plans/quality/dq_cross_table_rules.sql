WITH offences(rule_name, id, patient_id) AS (
    SELECT 'enrolled_without_signup', patient_id, patient_id
    FROM dim_patients WHERE portal_enrolled AND portal_signup_date IS NULL
    UNION SELECT 'signup_before_care', patient_id, patient_id
    FROM dim_patients WHERE portal_signup_date < patient_since
    UNION SELECT 'event_not_enrolled', event_id, patient_id
    FROM fact_portal_engagement JOIN dim_patients USING (patient_id) WHERE NOT portal_enrolled
    UNION SELECT 'event_before_signup', event_id, patient_id
    FROM fact_portal_engagement JOIN dim_patients USING (patient_id)
    WHERE event_date < portal_signup_date
    UNION SELECT 'no_show_not_in_person', encounter_id, patient_id
    FROM fact_encounters WHERE status = 'No-Show' AND encounter_type <> 'In-Person Visit'
    UNION SELECT 'telehealth_not_enabled', encounter_id, patient_id
    FROM fact_encounters JOIN dim_providers USING (provider_id)
    WHERE encounter_type = 'Telehealth' AND NOT telehealth_enabled
    UNION SELECT 'response_outside_campaign', response_id, patient_id
    FROM fact_campaign_responses JOIN dim_campaigns USING (campaign_id)
    WHERE response_date < start_date OR response_date > end_date
)
SELECT rule_name, count(id) AS violations, count(DISTINCT patient_id) AS patients,
       min(id) AS first_id
FROM unnest(['enrolled_without_signup', 'signup_before_care', 'event_not_enrolled',
             'event_before_signup', 'no_show_not_in_person', 'telehealth_not_enabled',
             'response_outside_campaign']) AS rules(rule_name)
LEFT JOIN offences USING (rule_name)
GROUP BY ALL
