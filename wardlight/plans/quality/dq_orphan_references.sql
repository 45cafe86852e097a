-- uses: source_rows
WITH links(child_table, child_column, parent_table) AS (
    VALUES ('fact_portal_engagement', 'patient_id', 'dim_patients'),
           ('fact_encounters', 'patient_id', 'dim_patients'),
           ('fact_satisfaction_surveys', 'patient_id', 'dim_patients'),
           ('fact_campaign_responses', 'patient_id', 'dim_patients'),
           ('dim_providers', 'department_id', 'dim_departments'),
           ('dim_patients', 'primary_department_id', 'dim_departments'),
           ('dim_campaigns', 'target_department_id', 'dim_departments'),
           ('fact_encounters', 'department_id', 'dim_departments'),
           ('fact_encounters', 'provider_id', 'dim_providers'),
           ('fact_campaign_responses', 'campaign_id', 'dim_campaigns')
), used AS (
    SELECT links.*, cells ->> child_column AS value, count(cells) AS n
    FROM links LEFT JOIN source_rows ON table_name = child_table
    GROUP BY ALL
), judged AS (
    SELECT *, value IS NOT NULL AND NOT EXISTS (
               FROM source_rows WHERE table_name = parent_table AND key_value = value) AS orphan
    FROM used
)
SELECT child_table, child_column, parent_table,
       sum(n)::BIGINT AS checked_rows,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(orphan, n, 0))::BIGINT AS orphan_rows,
       count(*) FILTER (orphan) AS orphan_keys,
       first(value ORDER BY n DESC, value) FILTER (orphan) AS worst_key
FROM judged
GROUP BY ALL
