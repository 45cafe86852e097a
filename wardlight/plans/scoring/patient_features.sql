-- uses: engagement_scores
SELECT * EXCLUDE (engagement_score, engagement_tier) FROM engagement_scores
