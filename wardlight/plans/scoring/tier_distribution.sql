-- uses: tiers, patient_scores
SELECT *, round_even(1000 * patients / nullif(total_patients, 0), 0) / 10 AS share_pct
FROM (SELECT tier_order,
             engagement_tier,
             count(patient_id) AS patients,
             (sum(patients) OVER ())::BIGINT AS total_patients
      FROM tiers LEFT JOIN patient_scores USING (engagement_tier)
      GROUP BY 1, 2)
ORDER BY tier_order
