-- uses: executive_summary, participation_rate
WITH layout(position, label, pattern, good_direction) AS (
    VALUES (1, 'Monthly active users', NULL, 'up'),
           (2, 'Patient participation rate', '%.1f%%', 'up'),
           (3, 'Net Promoter Score', NULL, 'up'),
           (4, 'Telehealth adoption', '%.1f%%', 'up'),
           (5, 'Average CSAT (of 5)', '%.2f', 'up'),
           (6, 'Appointment no-show rate', '%.1f%%', 'down')
), points(position, year_month, figure) AS (
    SELECT unnest([1, 3, 4, 5, 6]), year_month,
           unnest([active_users, nps_score, telehealth_adoption_pct, avg_csat, no_show_rate_pct])
    FROM executive_summary
    UNION ALL
    SELECT 2, year_month, participation_rate_pct FROM participation_rate
)
SELECT position,
       label,
       line[-1] AS value,
       coalesce(printf(pattern, value), format('{:,}', round_even(value, 0)::BIGINT)) AS value_fmt,
       round_even(round(1000 * (value - line[-2]) / abs(nullif(line[-2], 0)), 8), 0) / 10
           AS delta_pct,
       coalesce(list_reverse(list_reverse(line)[:12]), []) AS sparkline,
       good_direction,
       CASE WHEN coalesce(delta_pct, 0) = 0 THEN 'flat'
            WHEN (delta_pct > 0) = (good_direction = 'up') THEN 'up'
            ELSE 'down' END AS trend
FROM layout
LEFT JOIN (SELECT position, list(figure ORDER BY year_month) AS line FROM points GROUP BY ALL)
    USING (position)
ORDER BY position
