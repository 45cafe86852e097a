-- uses: calendar_encounters
SELECT year_month, e.department_id, provider_id, provider_name, region AS provider_region,
       count(*) AS total_encounters,
       count(*) FILTER (in_person) AS in_person_visits,
       count(*) FILTER (remote) AS telehealth_visits,
       count(*) FILTER (missed) AS no_shows,
       round((avg(100 * remote::INT) FILTER (remote OR in_person))::DECIMAL(30, 10), 1)::DOUBLE
           AS telehealth_adoption_pct,
       round((100 * no_shows / nullif(in_person_visits, 0))::DECIMAL(30, 10), 1)::DOUBLE
           AS no_show_rate_pct,
       CASE WHEN telehealth_adoption_pct >= 40 THEN 'High Adoption'
            WHEN telehealth_adoption_pct >= 25 THEN 'Moderate Adoption'
            ELSE 'Low Adoption' END AS adoption_flag
FROM calendar_encounters AS e JOIN dim_providers USING (provider_id)
WHERE e.department_id IN (SELECT department_id FROM dim_departments)
GROUP BY 1, 2, 3, 4, 5
