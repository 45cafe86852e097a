SELECT campaign_id, patient_id
FROM dim_campaigns
JOIN dim_patients
  ON (target_department_id IS NULL OR target_department_id = primary_department_id)
 AND CASE target_segment
         WHEN 'Chronic Condition' THEN chronic_condition_flag = 1
         WHEN '65+' THEN age >= 65
         WHEN 'Medicaid/Uninsured' THEN insurance_type IN ('Medicaid', 'Uninsured')
         ELSE true
     END
