-- uses: calendar_encounters
SELECT quarter, e.department_id, region AS provider_region,
       count(*) AS total_encounters,
       count(*) FILTER (remote) AS telehealth_visits,
       count(*) FILTER (in_person) AS in_person_visits,
       count(*) FILTER (missed) AS no_shows,
       avg(remote::INT) FILTER (remote OR in_person) AS telehealth_adoption,
       no_shows / nullif(in_person_visits, 0) AS no_show_rate
FROM calendar_encounters AS e LEFT JOIN dim_providers USING (provider_id)
GROUP BY 1, 2, 3
