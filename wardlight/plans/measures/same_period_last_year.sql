-- uses: calendar_events
WITH monthly AS (
    SELECT region, year_month, year, month, count(DISTINCT patient_id) AS users, count(*) AS n
    FROM calendar_events LEFT JOIN dim_patients USING (patient_id)
    GROUP BY ALL
)
SELECT this.region,
       this.year_month,
       this.users AS active_patients,
       this.n AS portal_events,
       earlier.users AS active_patients_last_year,
       earlier.n AS portal_events_last_year,
       this.users / nullif(earlier.users, 0) - 1 AS active_growth,
       this.n / earlier.n - 1 AS events_growth
FROM monthly AS this
LEFT JOIN monthly AS earlier
       ON earlier.region IS NOT DISTINCT FROM this.region
      AND earlier.month = this.month AND earlier.year = this.year - 1
