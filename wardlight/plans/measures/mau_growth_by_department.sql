-- uses: calendar_events
WITH monthly AS (
    SELECT primary_department_id, year_month, year * 12 + month AS n,
           count(DISTINCT patient_id) AS users
    FROM calendar_events JOIN dim_patients USING (patient_id)
    WHERE primary_department_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.primary_department_id,
       this.year_month,
       this.users AS active_users,
       if(earlier.n = this.n - 1, earlier.users, NULL) AS prior_month_users,
       this.users / prior_month_users - 1 AS mom_growth,
       earlier.users AS previous_row_users,
       this.users / earlier.users - 1 AS previous_row_growth
FROM monthly AS this
ASOF LEFT JOIN monthly AS earlier
  ON this.primary_department_id = earlier.primary_department_id AND this.n > earlier.n
