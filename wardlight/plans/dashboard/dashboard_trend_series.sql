-- uses: executive_summary, nps_csat_trends
SELECT series,
       (row_number() OVER (PARTITION BY series ORDER BY year_month))::INT AS point_no,
       year_month,
       strftime(first_date, '%b ''%y') AS month_label,
       value
FROM (SELECT 'mau' AS series, year_month, active_users::DOUBLE AS value FROM executive_summary
      UNION ALL SELECT 'nps', year_month, nps_score FROM nps_csat_trends
      UNION ALL SELECT 'csat', year_month, avg_csat FROM nps_csat_trends)
JOIN calendar_months USING (year_month)
