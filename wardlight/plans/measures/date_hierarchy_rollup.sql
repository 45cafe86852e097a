-- uses: calendar_events, calendar_encounters
SELECT ['month', 'quarter', 'year', 'total'][1 + bit_count(grouping(year, quarter, year_month))]
           AS grain,
       coalesce(year_month, quarter, year::TEXT, 'all') AS period,
       count(DISTINCT patient_id) FILTER (event_id IS NOT NULL) AS active_patients,
       count(event_id) AS portal_events,
       avg(session_duration_sec) AS avg_session_sec,
       count(encounter_id) AS encounters,
       avg(remote::INT) FILTER (remote OR in_person) AS telehealth_adoption,
       count_if(missed) / nullif(count_if(in_person), 0) AS no_show_rate
FROM (FROM calendar_days
      UNION ALL BY NAME FROM calendar_events
      UNION ALL BY NAME FROM calendar_encounters)
GROUP BY ROLLUP (year, quarter, year_month)
