-- uses: tiers, scores_by_date
SELECT as_of_date, engagement_tier, count(patient_id) AS patients,
       avg(engagement_score) AS avg_score
FROM (SELECT last_date AS as_of_date, engagement_tier FROM calendar_months, tiers)
LEFT JOIN scores_by_date USING (as_of_date, engagement_tier)
GROUP BY ALL
