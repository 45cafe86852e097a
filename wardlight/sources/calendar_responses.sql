-- uses: calendar_days
SELECT DISTINCT * FROM fact_campaign_responses JOIN calendar_days ON response_date = date_key
