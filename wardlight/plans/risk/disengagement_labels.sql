-- uses: patient_scores
SELECT patient_id, tenure_days, days_since_last_active,
       (days_since_last_active >= 60)::INT AS disengaged
FROM patient_scores
WHERE tenure_days >= 60
