-- uses: summary_by_slice
SELECT * EXCLUDE (sliced) FROM summary_by_slice WHERE sliced ORDER BY year_month
