-- uses: calendar_days
SELECT DISTINCT * FROM fact_portal_engagement JOIN calendar_days ON event_date = date_key
