-- uses: fenced_scores
SELECT group_name, count(*) AS patients, q1, median_score, q3,
       least(q1, min(engagement_score) FILTER (side IS NULL)) AS whisker_low,
       greatest(q3, max(engagement_score) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers,
       count(*) FILTER (side = 'high') AS high_outliers
FROM fenced_scores
GROUP BY group_name, q1, median_score, q3
