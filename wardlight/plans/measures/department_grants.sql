SELECT DISTINCT lower(user_principal) AS user_principal, department_id
FROM department_leads JOIN dim_departments USING (department_id)
WHERE user_principal IS NOT NULL
