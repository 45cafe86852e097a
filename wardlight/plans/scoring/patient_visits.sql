SELECT patient_id,
       count(DISTINCT encounter_id) FILTER (encounter_type = 'Telehealth') AS telehealth_visits,
       count(DISTINCT encounter_id) FILTER (status = 'No-Show') AS no_shows
FROM dim_patients
LEFT JOIN (FROM fact_encounters WHERE (encounter_date > '2026-08-08') IS NOT TRUE)
    USING (patient_id)
GROUP BY ALL
