-- uses: cohort_retention
SELECT cohort_month, months_since_signup, retention_pct,
       round(retention_pct::DECIMAL(9, 1) * 0.06)::INT AS heat_step
FROM (FROM (SELECT DISTINCT cohort_month FROM cohort_retention ORDER BY 1 DESC LIMIT 10),
           (SELECT DISTINCT months_since_signup
            FROM cohort_retention WHERE months_since_signup < 10))
LEFT JOIN cohort_retention USING (cohort_month, months_since_signup)
ORDER BY 1, 2
