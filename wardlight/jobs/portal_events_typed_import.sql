-- uses: landed_fields
SELECT line_id, reject_reason, unnest(if(reject_reason IS NULL, typed, NULL))
FROM (SELECT line_id,
             CASE WHEN len(texts) <> 6 THEN 'field_count'
                  WHEN texts[1] IS NULL THEN 'missing_key'
                  WHEN texts[3] IS NOT NULL AND dates[3] IS NULL THEN 'bad_value'
                  WHEN texts[5] IS NOT NULL AND ints[5] IS NULL THEN 'bad_value' END
                      AS reject_reason,
             {event_id: texts[1], patient_id: texts[2], event_date: dates[3], event_type: texts[4],
              session_duration_sec: ints[5], device_type: texts[6]} AS typed
      FROM landed_fields
      WHERE target_table = 'fact_portal_engagement')
