-- uses: cohort_retention
SELECT cohort_month, cohort_patients,
       cell[0] AS m0, cell[1] AS m1, cell[2] AS m2, cell[3] AS m3, cell[4] AS m4,
       cell[5] AS m5, cell[6] AS m6, cell[7] AS m7, cell[8] AS m8, cell[9] AS m9,
       cell[10] AS m10, cell[11] AS m11, cell[12] AS m12
FROM (SELECT cohort_month, cohort_patients,
             map_from_entries(list((months_since_signup, retention_pct))) AS cell
      FROM cohort_retention
      GROUP BY ALL)
ORDER BY cohort_month
