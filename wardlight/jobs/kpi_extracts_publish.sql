-- uses: monthly_active_users, participation_rate, department_engagement, cohort_retention
-- uses: noshow_telehealth_by_department, campaign_effectiveness, nps_csat_trends, executive_summary
SELECT position, extract_name, 'ok' AS status, row_count, header, NULL::TEXT AS error
FROM (VALUES
    (1, 'monthly_active_users', (SELECT count(*) FROM monthly_active_users),
     'year_month,active_users,cumulative_enrolled,mau_rate_pct'),
    (2, 'participation_rate', (SELECT count(*) FROM participation_rate),
     'year_month,panel_size,participating_patients,participation_rate_pct,chronic_participants'),
    (3, 'department_engagement', (SELECT count(*) FROM department_engagement),
     'department_name,year_month,total_events,active_patients,avg_session_sec,'
     || 'engagement_rank_in_month'),
    (4, 'cohort_retention', (SELECT count(*) FROM cohort_retention),
     'cohort_month,cohort_patients,months_since_signup,active_patients,retention_pct'),
    (5, 'noshow_telehealth_by_department', (SELECT count(*) FROM noshow_telehealth_by_department),
     'year_month,department_name,total_encounters,in_person_visits,telehealth_visits,'
     || 'telehealth_adoption_pct,no_shows,no_show_rate_pct'),
    (6, 'campaign_effectiveness', (SELECT count(*) FROM campaign_effectiveness),
     'campaign_id,campaign_name,patients_reached,patients_engaged,campaign_engagement_rate_pct,'
     || 'avg_events_30d_before,avg_events_30d_after,avg_engagement_lift'),
    (7, 'nps_csat_trends', (SELECT count(*) FROM nps_csat_trends),
     'year_month,responses,nps_score,avg_csat,nps_mom_change,csat_mom_change'),
    (8, 'executive_summary', (SELECT count(*) FROM executive_summary),
     'year_month,active_users,portal_events,avg_session_sec,telehealth_visits,'
     || 'telehealth_adoption_pct,no_show_rate_pct,nps_score,avg_csat,campaign_touches,'
     || 'campaign_engaged')
) AS extracts(position, extract_name, row_count, header)
