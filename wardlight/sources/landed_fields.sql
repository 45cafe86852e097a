-- Each data line's trimmed fields, and what each would be as a date, an integer and a boolean.
SELECT *,
       [nullif(trim(f, ' '), '') FOR f IN string_split(line_text, ',')] AS texts,
       [CASE WHEN regexp_full_match(f, '(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(f AS DATE) END FOR f IN texts] AS dates,
       [CASE WHEN regexp_full_match(f, '-?[0-9]+') THEN try_cast(f AS INT) END FOR f IN texts]
           AS ints,
       [CASE lower(f) WHEN 'true' THEN true WHEN 'false' THEN false END FOR f IN texts] AS booleans
FROM landed_csv_lines
WHERE line_no <> 1
