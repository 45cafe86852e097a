-- uses: landed_fields
WITH original AS (
    SELECT DISTINCT * FROM fact_encounters
), winners(encounter_id, patient_id, provider_id, department_id, encounter_date, encounter_type,
           status) AS (
    SELECT texts[1], texts[2], texts[3], texts[4], dates[5], texts[6], texts[7]
    FROM landed_fields
    WHERE target_table = 'fact_encounters' AND len(texts) = 7 AND texts[1] IS NOT NULL
      AND (texts[5] IS NULL OR dates[5] IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY landed_at DESC, line_id DESC) = 1
), tagged AS (
    SELECT 'before' AS tag, * FROM original
    UNION ALL SELECT 'after', * FROM original ANTI JOIN winners USING (encounter_id)
    UNION ALL SELECT 'after', * FROM winners
    UNION ALL
    SELECT if(encounter_id IN (SELECT encounter_id FROM original), 'updated', 'inserted'), *
    FROM (FROM winners EXCEPT FROM original)
)
SELECT strftime(encounter_date, '%Y-%m') AS year_month,
       department_id,
       count(*) FILTER (tag = 'before') AS encounters_before,
       count(*) FILTER (tag = 'after') AS encounters_after,
       count(*) FILTER (tag = 'before' AND status = 'No-Show') AS no_shows_before,
       count(*) FILTER (tag = 'after' AND status = 'No-Show') AS no_shows_after,
       count(*) FILTER (tag = 'inserted') AS rows_inserted,
       count(*) FILTER (tag = 'updated') AS rows_updated
FROM tagged
GROUP BY ALL
