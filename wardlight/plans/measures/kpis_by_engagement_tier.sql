-- uses: tiers, patient_scores, calendar_facts
SELECT engagement_tier,
       count(DISTINCT patient_id) AS patients,
       count(event_id) AS portal_events,
       count(encounter_id) AS encounters,
       count(survey_id) AS surveys,
       count(response_id) AS campaign_touches,
       count_if(missed) / nullif(count_if(in_person), 0) AS no_show_rate,
       avg(vote) AS nps,
       count(*) FILTER (engaged_flag) / nullif(campaign_touches, 0) AS campaign_rate
FROM tiers
LEFT JOIN patient_scores USING (engagement_tier)
LEFT JOIN calendar_facts USING (patient_id)
GROUP BY 1
