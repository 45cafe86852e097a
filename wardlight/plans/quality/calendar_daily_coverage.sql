-- uses: calendar_days
SELECT *,
       (SELECT count(DISTINCT event_id) FROM fact_portal_engagement WHERE event_date = date_key)
           AS portal_events,
       (SELECT count(DISTINCT encounter_id) FROM fact_encounters WHERE encounter_date = date_key)
           AS encounters,
       (SELECT count(DISTINCT survey_id)
        FROM fact_satisfaction_surveys WHERE survey_date = date_key)
           AS surveys,
       (SELECT count(DISTINCT response_id)
        FROM fact_campaign_responses WHERE response_date = date_key)
           AS campaign_touches
FROM calendar_days
