-- uses: source_rows
SELECT table_name, key_value, count(*) AS copies, count(DISTINCT cells) AS versions
FROM source_rows
GROUP BY ALL
HAVING copies > 1 OR key_value IS NULL
