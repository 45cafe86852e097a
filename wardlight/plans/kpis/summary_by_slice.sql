-- The executive summary twice: over everything, and over the default slice of patients.
-- uses: calendar_months, calendar_facts
WITH cells AS (
    SELECT year_month, unnest([false, true]) AS sliced FROM calendar_months
), facts AS (
    SELECT *, region IN ('Coastal', 'Valley') AND insurance_type IN ('Commercial', 'Medicare')
               AS in_slice
    FROM calendar_facts LEFT JOIN dim_patients USING (patient_id)
)
SELECT sliced,
       cells.year_month,
       count(DISTINCT patient_id) FILTER (event_id IS NOT NULL) AS active_users,
       count(event_id) AS portal_events,
       round(avg(session_duration_sec)) AS avg_session_sec,
       count(*) FILTER (remote) AS telehealth_visits,
       round((avg(100 * remote::INT) FILTER (remote OR in_person))::DECIMAL(30, 10), 1)::DOUBLE
           AS telehealth_adoption_pct,
       round((100 * count_if(missed) / nullif(count_if(in_person), 0))::DECIMAL(30, 10), 1)::DOUBLE
           AS no_show_rate_pct,
       round(avg(vote)::DECIMAL(30, 10), 1)::DOUBLE AS nps_score,
       round(avg(csat_score)::DECIMAL(30, 10), 2)::DOUBLE AS avg_csat,
       count(response_id) AS campaign_touches,
       count(*) FILTER (engaged_flag) AS campaign_engaged
FROM cells LEFT JOIN facts ON facts.year_month = cells.year_month AND (in_slice OR NOT sliced)
GROUP BY 1, 2
