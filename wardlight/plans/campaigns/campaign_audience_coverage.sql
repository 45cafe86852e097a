-- uses: campaign_audience
SELECT campaign_id,
       count(targeted) AS audience_size,
       count(*) FILTER (targeted AND touched) AS touched_in_audience,
       count(*) FILTER (targeted AND engaged) AS engaged_in_audience,
       count(*) FILTER (targeted IS NULL AND touched) AS touched_outside,
       touched_in_audience / nullif(audience_size, 0) AS coverage
FROM (SELECT *, true AS targeted FROM campaign_audience)
FULL JOIN (SELECT campaign_id, patient_id, true AS touched, bool_or(engaged_flag) AS engaged
           FROM fact_campaign_responses
           WHERE patient_id IS NOT NULL
           GROUP BY ALL) USING (campaign_id, patient_id)
RIGHT JOIN dim_campaigns USING (campaign_id)
GROUP BY 1
