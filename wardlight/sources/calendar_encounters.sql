-- uses: calendar_days
SELECT DISTINCT *,
       encounter_type IS NOT DISTINCT FROM 'In-Person Visit' AS in_person,
       encounter_type IS NOT DISTINCT FROM 'Telehealth' AS remote,
       status IS NOT DISTINCT FROM 'No-Show' AS missed
FROM fact_encounters JOIN calendar_days ON encounter_date = date_key
