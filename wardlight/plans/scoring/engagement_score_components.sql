-- uses: patient_scores
SELECT patient_id, recency, frequency, depth, breadth, engagement_score, engagement_tier
FROM patient_scores
