WITH expected(target_table, header) AS (
    VALUES ('fact_portal_engagement',
            'event_id,patient_id,event_date,event_type,session_duration_sec,device_type'),
           ('fact_encounters',
            'encounter_id,patient_id,provider_id,department_id,encounter_date,'
            || 'encounter_type,status'),
           ('dim_patients',
            'patient_id,age,gender,region,insurance_type,primary_department_id,'
            || 'chronic_condition_flag,patient_since,portal_enrolled,portal_signup_date,'
            || 'preferred_device')
), numbered AS (
    SELECT *, line_no <> 1 AS is_data,
           row_number() OVER (PARTITION BY target_table, line_text, line_no <> 1
                              ORDER BY landed_at, line_id) AS occurrence
    FROM landed_csv_lines JOIN expected USING (target_table)
)
SELECT file_name,
       target_table,
       bool_or(NOT is_data AND regexp_replace(line_text, '^\x{FEFF}', '') = header) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(split(line_text, ',')) <> len(split(header, ',')))
           AS ragged_lines,
       count(*) FILTER (is_data AND occurrence > 1) AS repeated_lines,
       data_lines > 0 AND repeated_lines = data_lines AS is_resend
FROM numbered
GROUP BY 1, 2
