-- uses: engagement_scores
SELECT * REPLACE (nullif(patient_id, '') AS patient_id,
                  nullif(s.region, '') AS region,
                  nullif(insurance_type, '') AS insurance_type)
FROM engagement_scores AS s
