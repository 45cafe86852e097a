-- uses: executive_summary
SELECT year_month,
       active_users,
       lag(active_users) OVER (ORDER BY year_month) AS prior_month_users,
       active_users / nullif(prior_month_users, 0) - 1 AS mom_growth,
       nps_score,
       CASE WHEN nps_score >= 30 THEN 'Strong' WHEN nps_score >= 0 THEN 'Improving'
            ELSE 'Needs Attention' END AS nps_category,
       telehealth_adoption_pct,
       CASE WHEN telehealth_adoption_pct >= 40 THEN 'High Adoption'
            WHEN telehealth_adoption_pct >= 25 THEN 'Moderate Adoption'
            ELSE 'Low Adoption' END AS adoption_flag
FROM executive_summary
ORDER BY year_month
