SELECT encounter_id,
       copies,
       concat_ws(',',
           if(e.patient_id IS NOT NULL AND p.patient_id IS NULL, 'unknown_patient', NULL),
           if(e.provider_id IS NOT NULL AND c.provider_id IS NULL, 'unknown_provider', NULL),
           if(e.department_id IS NOT NULL AND d.department_id IS NULL, 'unknown_department', NULL),
           if(encounter_date NOT BETWEEN '2024-01-01' AND '2026-08-08', 'off_calendar', NULL),
           if(encounter_type NOT IN ('In-Person Visit', 'Telehealth', 'Lab Work', 'Portal Message'),
              'bad_type', NULL),
           if(status NOT IN ('Completed', 'No-Show', 'Cancelled'), 'bad_status', NULL)) AS reasons,
       if(reasons = '', 'warehouse', 'quarantine') AS destination
FROM (SELECT *, count(*) AS copies FROM fact_encounters GROUP BY ALL) AS e
LEFT JOIN dim_patients AS p ON p.patient_id = e.patient_id
LEFT JOIN dim_providers AS c ON c.provider_id = e.provider_id
LEFT JOIN dim_departments AS d ON d.department_id = e.department_id
