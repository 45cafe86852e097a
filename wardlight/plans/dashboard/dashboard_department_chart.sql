-- uses: department_engagement
SELECT (row_number() OVER (ORDER BY total_events DESC, department_name))::INT AS position,
       year_month, department_name, total_events
FROM department_engagement
WHERE year_month = (SELECT max(year_month) FROM department_engagement)
