-- uses: dashboard_tiles, dashboard_trend_series, dashboard_department_chart
-- uses: dashboard_cohort_heatmap, dashboard_campaign_chart, tier_distribution
WITH members(name, body) AS (
    SELECT 'tiles', to_json(list(
               {label: label, value: value, value_fmt: value_fmt, delta_pct: delta_pct,
                sparkline: sparkline, good_direction: good_direction} ORDER BY position))
    FROM dashboard_tiles
    UNION ALL
    SELECT series || '_series', to_json(
               {labels: list(year_month ORDER BY point_no),
                   "values": list(value ORDER BY point_no)})
    FROM dashboard_trend_series GROUP BY series
    UNION ALL
    SELECT 'dept_chart', to_json(
               {labels: coalesce(list(nullif(department_name, '') ORDER BY position), []),
                "values": coalesce(list(total_events ORDER BY position), []),
                month: max(year_month)})
    FROM dashboard_department_chart
    UNION ALL
    SELECT 'cohort_chart', to_json(
               {cohorts: list(cohort_month ORDER BY cohort_month), months: months,
                matrix: list(cells ORDER BY cohort_month)})
    FROM (SELECT cohort_month,
                 list(months_since_signup ORDER BY months_since_signup) AS months,
                 list(retention_pct ORDER BY months_since_signup) AS cells
          FROM dashboard_cohort_heatmap GROUP BY ALL)
    GROUP BY months
    UNION ALL
    SELECT 'campaign_chart', to_json(
               {labels: list(nullif(campaign_id, '') ORDER BY position),
                names: list(nullif(campaign_name, '') ORDER BY position),
                "values": list(avg_engagement_lift ORDER BY position),
                engagement_rate: list(campaign_engagement_rate_pct ORDER BY position)})
    FROM dashboard_campaign_chart HAVING count(*) > 0
    UNION ALL
    SELECT 'tier_chart', to_json(
               {labels: list(engagement_tier ORDER BY tier_order),
                "values": list(patients ORDER BY tier_order), total: max(total_patients)})
    FROM tier_distribution
)
SELECT name || replace(node.fullkey[2:], '"', '') AS path,
       if(node.type = 'VARCHAR', NULL, node.atom)::DOUBLE AS number_value,
       if(node.type = 'VARCHAR', node.atom ->> '$', NULL) AS text_value
FROM members, json_tree(body) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY')
