-- phrase_index: DuckDB SQL over the input tables, used to check the Spark job.
WITH texts AS (
  SELECT doc_id, published, string_split(lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')), ' ') AS words
  FROM articles WHERE text IS NOT NULL),
places AS (
  SELECT doc_id, published, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
SELECT word, doc_id, published, CAST(list(place ORDER BY place) AS INTEGER[]) AS positions
FROM places WHERE word <> '' GROUP BY word, doc_id, published
