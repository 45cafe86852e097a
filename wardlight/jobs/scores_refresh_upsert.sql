-- uses: tiers, scores_by_date
WITH ranked AS (
    FROM scores_by_date LEFT JOIN tiers USING (engagement_tier)
)
SELECT patient_id,
       fresh.engagement_score,
       fresh.engagement_tier,
       earlier.engagement_score AS previous_score,
       earlier.engagement_tier AS previous_tier,
       if(earlier.as_of_date IS NULL, 'new',
          coalesce(['down', 'same', 'up'][2 + sign(fresh.tier_order - earlier.tier_order)],
              'unknown'))
           AS movement
FROM (FROM ranked WHERE as_of_date = '2026-08-08') AS fresh
LEFT JOIN (FROM ranked WHERE as_of_date = '2026-07-09') AS earlier USING (patient_id)
