-- uses: patient_scores, patient_visits
SELECT *,
       CASE WHEN engagement_score < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
            WHEN engagement_score > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
FROM (SELECT if(telehealth_visits > 0, 'adopters', 'non_adopters') AS group_name,
             patient_id,
             engagement_score,
             quantile_cont(engagement_score, 0.25) OVER own_group AS q1,
             quantile_cont(engagement_score, 0.5) OVER own_group AS median_score,
             quantile_cont(engagement_score, 0.75) OVER own_group AS q3
      FROM patient_scores JOIN patient_visits USING (patient_id)
      WHERE engagement_score IS NOT NULL
      WINDOW own_group AS (PARTITION BY telehealth_visits > 0))
