-- uses: fenced_scores
SELECT group_name, patient_id, engagement_score, side FROM fenced_scores WHERE side IS NOT NULL
