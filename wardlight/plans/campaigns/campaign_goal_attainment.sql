-- uses: campaign_effectiveness
SELECT campaign_id,
       dim_campaigns.campaign_name,
       rate_goal::DOUBLE AS target_engagement_rate_pct,
       campaign_engagement_rate_pct,
       (campaign_engagement_rate_pct::DECIMAL(18, 1) - rate_goal)::DOUBLE AS rate_gap,
       CASE WHEN rate_goal > 0 THEN campaign_engagement_rate_pct / rate_goal END AS rate_attainment,
       lift_goal::DOUBLE AS target_lift,
       avg_engagement_lift,
       (avg_engagement_lift::DECIMAL(18, 2) - lift_goal)::DOUBLE AS lift_gap,
       CASE WHEN lift_goal > 0 THEN avg_engagement_lift / lift_goal END AS lift_attainment,
       CASE WHEN rate_goal IS NULL AND lift_goal IS NULL THEN 'no_goal'
            WHEN avg_engagement_lift IS NULL THEN 'no_actuals'
            WHEN coalesce(rate_gap >= 0, true) AND coalesce(lift_gap >= 0, true) THEN 'met'
            WHEN rate_gap >= 0 OR lift_gap >= 0 THEN 'partly_met'
            ELSE 'missed' END AS goal_status
FROM dim_campaigns
LEFT JOIN (SELECT campaign_id, target_engagement_rate_pct AS rate_goal, target_lift AS lift_goal
           FROM campaign_goals
           QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY set_at DESC, goal_id DESC) = 1)
    USING (campaign_id)
LEFT JOIN campaign_effectiveness USING (campaign_id)
