-- uses: source_rows, source_columns
SELECT table_name,
       column_name,
       count(cells) AS row_count,
       count(cells) - count(cells ->> column_name) AS null_count,
       count(*) FILTER (trim(cells ->> column_name, ' ') = '') AS blank_count,
       ordinal_position = 1 OR column_name IN ('department_name', 'provider_name', 'campaign_name')
           AS is_required,
       null_count = 0 OR NOT is_required AS passed
FROM source_columns LEFT JOIN source_rows USING (table_name)
GROUP BY table_name, column_name, ordinal_position
