-- All measures under the default context, the department scorecard.
-- uses: calendar_events, calendar_encounters, calendar_surveys, calendar_responses, patient_scores
WITH people AS (
    SELECT patient_id, portal_enrolled, department_name
    FROM dim_patients LEFT JOIN dim_departments ON department_id = primary_department_id
    WHERE insurance_type IS NOT NULL
), quarters AS (
    SELECT quarter, min(date_key) AS opens, max(date_key) AS closes FROM calendar_days GROUP BY ALL
), actions AS (
    FROM calendar_events JOIN people USING (patient_id)
), facts AS (
    SELECT quarter, department_name, event_id, patient_id AS active, session_duration_sec
    FROM actions
    UNION ALL BY NAME
    SELECT q.quarter, department_name, patient_id AS active_before
    FROM actions JOIN quarters AS q
      ON event_date BETWEEN opens - INTERVAL 1 MONTH AND last_day(closes - INTERVAL 1 MONTH)
    UNION ALL BY NAME
    SELECT DISTINCT q.quarter, department_name, patient_id, event_date AS rolling_day
    FROM actions JOIN quarters AS q ON event_date BETWEEN closes + 1 - INTERVAL 3 MONTH AND closes
    UNION ALL BY NAME
    SELECT quarter, department_name, encounter_id, in_person, remote, missed
    FROM calendar_encounters LEFT JOIN dim_departments USING (department_id)
    WHERE patient_id IN (SELECT patient_id FROM people)
      AND provider_id IN (SELECT provider_id FROM dim_providers WHERE region IS NOT NULL)
    UNION ALL BY NAME
    SELECT quarter, department_name, vote, csat_score
    FROM calendar_surveys JOIN people USING (patient_id)
    UNION ALL BY NAME
    SELECT quarter, department_name, response_id, engaged_flag
    FROM calendar_responses JOIN people USING (patient_id) JOIN dim_campaigns USING (campaign_id)
    WHERE channel IS NOT NULL
), panels AS (
    SELECT department_name AS panel_of,
           count(*) AS panel,
           count(*) FILTER (people.portal_enrolled) AS enrolled,
           count(as_of_date) AS scored,
           avg(engagement_score) AS mean_score,
           count(*) FILTER (engagement_tier = 'High') AS high
    FROM people LEFT JOIN patient_scores USING (patient_id)
    GROUP BY ALL
)
SELECT quarter, department_name,
       count(DISTINCT active) AS active_patients,
       count(event_id) AS portal_events,
       avg(session_duration_sec) AS avg_session_sec,
       coalesce(max(panel), 0) AS all_patients,
       coalesce(max(enrolled), 0) AS enrolled_patients,
       active_patients / nullif(all_patients, 0) AS participation_rate,
       active_patients / nullif(count(DISTINCT active_before), 0) - 1 AS mau_mom_growth,
       count(rolling_day) / nullif(count(DISTINCT rolling_day), 0) AS rolling_avg_daily_active,
       coalesce(max(scored), 0) AS scored_patients,
       max(mean_score) AS avg_engagement_score,
       coalesce(max(high), 0) AS high_patients,
       high_patients / nullif(scored_patients, 0) AS high_share,
       count(encounter_id) AS total_encounters,
       count(*) FILTER (remote) AS telehealth_visits,
       count(*) FILTER (in_person) AS in_person_visits,
       count(*) FILTER (missed) AS no_shows,
       avg(remote::INT) FILTER (remote OR in_person) AS telehealth_adoption,
       no_shows / nullif(in_person_visits, 0) AS no_show_rate,
       avg(missed::INT) FILTER (in_person) AS in_person_no_show_rate,
       count(vote) AS survey_responses,
       count(*) FILTER (vote > 0) AS promoters,
       count(*) FILTER (vote < 0) AS detractors,
       avg(vote) AS nps,
       avg(csat_score) AS avg_csat,
       count(response_id) AS campaign_touches,
       count(*) FILTER (engaged_flag) AS campaign_engaged,
       campaign_engaged / nullif(campaign_touches, 0) AS engagement_rate
FROM facts LEFT JOIN panels ON panel_of IS NOT DISTINCT FROM department_name
GROUP BY 1, 2
