-- uses: landed_fields
WITH winners AS (
    SELECT texts[1] AS patient_id, ints[2], texts[3], texts[4], texts[5], texts[6], ints[7],
           dates[8], booleans[9], dates[10], texts[11]
    FROM landed_fields
    WHERE target_table = 'dim_patients' AND len(texts) = 11 AND texts[1] IS NOT NULL
      AND (texts[2] IS NULL OR ints[2] IS NOT NULL)
      AND (texts[7] IS NULL OR ints[7] IS NOT NULL)
      AND (texts[8] IS NULL OR dates[8] IS NOT NULL)
      AND (texts[9] IS NULL OR booleans[9] IS NOT NULL)
      AND (texts[10] IS NULL OR dates[10] IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY landed_at DESC, line_id DESC) = 1
), changed AS (
    FROM winners EXCEPT FROM dim_patients
)
SELECT *, 'unchanged' AS change_kind FROM dim_patients ANTI JOIN changed USING (patient_id)
UNION ALL
SELECT *, if(patient_id IN (SELECT patient_id FROM dim_patients), 'updated', 'inserted')
FROM changed
