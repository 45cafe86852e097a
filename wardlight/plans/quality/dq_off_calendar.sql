-- uses: source_rows, source_columns
SELECT table_name,
       count(cells) AS total_rows,
       count(*) FILTER (dated BETWEEN '2024-01-01' AND '2026-08-08') AS in_calendar,
       count(*) FILTER (dated < '2024-01-01') AS before_calendar,
       count(*) FILTER (dated > '2026-08-08') AS after_calendar,
       count(cells) - count(dated) AS undated,
       min(dated) AS min_date,
       max(dated) AS max_date
FROM (SELECT *, (cells ->> column_name)::DATE AS dated
      FROM (FROM source_columns WHERE table_name LIKE 'fact%' AND column_name LIKE '%date')
      LEFT JOIN source_rows USING (table_name))
GROUP BY ALL
