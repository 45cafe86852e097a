-- uses: calendar_months, calendar_facts
SELECT m.year_month,
       count(DISTINCT patient_id) FILTER (event_id IS NOT NULL) AS ytd_active_patients,
       count(event_id) AS ytd_events,
       avg(remote::INT) FILTER (remote OR in_person) AS ytd_telehealth_adoption,
       count_if(missed) / nullif(count_if(in_person), 0) AS ytd_no_show_rate,
       avg(vote) AS ytd_nps,
       count(*) FILTER (engaged_flag) / nullif(count(response_id), 0) AS ytd_campaign_rate
FROM calendar_months AS m
LEFT JOIN calendar_facts ON date_key BETWEEN date_trunc('year', first_date) AND last_date
GROUP BY 1
