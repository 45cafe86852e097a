-- uses: calendar_days
SELECT year_month, min(date_key) AS first_date, max(date_key) AS last_date
FROM calendar_days
GROUP BY ALL
