-- uses: department_grants, calendar_encounters
SELECT user_principal, year_month,
       count(DISTINCT department_id) AS departments,
       count(DISTINCT patient_id) AS patients,
       count(*) AS total_encounters,
       count(*) FILTER (in_person) AS in_person_visits,
       count(*) FILTER (remote) AS telehealth_visits,
       count(*) FILTER (missed) AS no_shows,
       no_shows / nullif(in_person_visits, 0) AS no_show_rate
FROM department_grants JOIN calendar_encounters USING (department_id)
GROUP BY 1, 2
