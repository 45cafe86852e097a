-- uses: campaign_effectiveness
SELECT (row_number() OVER best_first)::INT AS position,
       campaign_id, campaign_name, avg_engagement_lift, campaign_engagement_rate_pct,
       if(avg_engagement_lift > 0, 'Positive Lift', 'No Lift / Negative') AS lift_direction,
       (sum(avg_engagement_lift::DECIMAL(30, 2)) OVER best_first)::DOUBLE AS running_lift
FROM campaign_effectiveness
WINDOW best_first AS (ORDER BY avg_engagement_lift DESC, campaign_id)
