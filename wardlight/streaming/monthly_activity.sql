-- The live monthly table, with the exact count that its sketch estimates.
-- uses: calendar_days
SELECT year_month,
       count(*) AS rows_received,
       max(event_date) AS latest_event_date,
       count(DISTINCT patient_id) AS active_users
FROM fact_portal_engagement JOIN calendar_days ON event_date = date_key
GROUP BY ALL
