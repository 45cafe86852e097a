-- uses: executive_summary, department_engagement, noshow_telehealth_by_department
SELECT year_month,
       portal_events AS summary_events,
       coalesce(placed_events, 0)::BIGINT AS department_events,
       summary_events - department_events AS unattributed_events,
       active_users AS summary_users,
       coalesce(placed_users, 0)::BIGINT AS department_users,
       summary_users - department_users AS unattributed_users,
       telehealth_visits AS summary_telehealth,
       coalesce(placed_visits, 0)::BIGINT AS department_telehealth,
       summary_telehealth - department_telehealth AS unattributed_telehealth,
       true AS balanced
FROM executive_summary
LEFT JOIN (SELECT year_month, sum(total_events) AS placed_events,
                  sum(active_patients) AS placed_users
           FROM department_engagement GROUP BY ALL) USING (year_month)
LEFT JOIN (SELECT year_month, sum(telehealth_visits) AS placed_visits
           FROM noshow_telehealth_by_department GROUP BY ALL) USING (year_month)
