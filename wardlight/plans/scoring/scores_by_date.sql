-- uses: activity_by_date
WITH signals AS (
    SELECT *,
           if(days_since_last_active > 180, 180, days_since_last_active) AS r,
           least(events_90d, quantile_cont(events_90d, 0.98) OVER (PARTITION BY as_of_date)) AS f,
           distinct_active_days_180d AS d,
           messages_180d + lab_views AS b
    FROM activity_by_date
), scaled AS (
    SELECT * EXCLUDE (r, f, d, b),
           1 - (r - min(r) OVER w) / coalesce(nullif(max(r) OVER w - min(r) OVER w, 0), 1)
               AS recency,
           (f - min(f) OVER w) / coalesce(nullif(max(f) OVER w - min(f) OVER w, 0), 1) AS frequency,
           (d - min(d) OVER w) / coalesce(nullif(max(d) OVER w - min(d) OVER w, 0), 1) AS depth,
           (b - min(b) OVER w) / coalesce(nullif(max(b) OVER w - min(b) OVER w, 0), 1) AS breadth
    FROM signals
    WINDOW w AS (PARTITION BY as_of_date)
)
SELECT *,
       round_even(round(400 * recency + 300 * frequency + 200 * depth + 100 * breadth, 8), 0) / 10
           AS engagement_score,
       CASE WHEN engagement_score > 75 THEN 'High'
            WHEN engagement_score > 50 THEN 'Medium'
            WHEN engagement_score > 25 THEN 'Low'
            WHEN engagement_score >= 0 THEN 'Inactive' END AS engagement_tier
FROM scaled
