-- uses: portal_events_typed_import
SELECT event_id, patient_id, event_date, event_type, session_duration_sec, device_type, line_id
FROM portal_events_typed_import
JOIN landed_csv_lines USING (line_id)
ANTI JOIN (SELECT event_id FROM fact_portal_engagement) USING (event_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, line_id) = 1
