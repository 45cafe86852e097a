-- What loading the source tables from CSV reports; there, empty text is null.
-- uses: source_rows, source_columns, calendar_days
SELECT table_name,
       (SELECT count(*) FROM source_rows AS s WHERE s.table_name = c.table_name) AS rows_read,
       count(DISTINCT key_value) AS rows_loaded,
       count(cells) - count(nullif(cells ->> column_name, '')) AS null_cells
FROM source_columns AS c LEFT JOIN (SELECT DISTINCT * FROM source_rows) USING (table_name)
GROUP BY c.table_name
UNION ALL
SELECT 'dim_date', 0, count(*), 0 FROM calendar_days
