-- uses: folded_documents
WITH RECURSIVE
  split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded_documents),
  shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
  sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
  common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
  links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.size + b.size - n)),
  reached AS (
    SELECT doc_id, doc_id AS reached_id FROM sizes
    UNION SELECT doc_id, other FROM reached JOIN links ON one = reached_id)
SELECT doc_id, size AS n_shingles, min(reached_id) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
