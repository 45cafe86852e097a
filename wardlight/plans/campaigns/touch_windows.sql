-- Every touch of a patient in a known campaign, compared with each of that patient's events.
SELECT response_id, campaign_id, patient_id, engaged_flag,
       count(*) FILTER (event_date - response_date BETWEEN -30 AND -1) AS events_before,
       count(*) FILTER (event_date - response_date BETWEEN 0 AND 30) AS events_after,
       events_after - events_before AS lift,
       (min(event_date - response_date) FILTER (event_date - response_date BETWEEN 0 AND 30))::INT
           AS days_to_first_event
FROM (SELECT DISTINCT * FROM fact_campaign_responses SEMI JOIN dim_campaigns USING (campaign_id))
LEFT JOIN (SELECT DISTINCT * FROM fact_portal_engagement) USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY 1, 2, 3, 4
