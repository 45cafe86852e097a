-- The exact counts that the stored sketches estimate.
-- uses: calendar_events
SELECT grain, period, all_types, if(all_types, NULL, e.event_type) AS event_type,
       count(DISTINCT patient_id) AS active_patients
FROM (SELECT patient_id, event_type,
             unnest(['total', 'year', 'quarter', 'month']) AS grain,
             unnest(['all', year::TEXT, quarter, year_month]) AS period
      FROM calendar_events
      WHERE patient_id IS NOT NULL) AS e,
     (VALUES (true), (false)) AS choices(all_types)
GROUP BY 1, 2, 3, 4
