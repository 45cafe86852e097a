-- uses: calendar_events, calendar_encounters, calendar_surveys, calendar_responses
FROM calendar_events
UNION ALL BY NAME FROM calendar_encounters
UNION ALL BY NAME FROM calendar_surveys
UNION ALL BY NAME FROM calendar_responses
