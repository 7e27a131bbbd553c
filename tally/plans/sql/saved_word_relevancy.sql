-- saved_word_relevancy: DuckDB SQL over the input tables, used to check the Spark job.
WITH words AS (
  SELECT DISTINCT word FROM saved_words),
phrases AS (
  SELECT word, lower(array_to_string(regexp_extract_all(word, '[\p{L}\p{N}]+'), ' ')) AS phrase FROM words),
docs AS (
  SELECT doc_id, ' ' || lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')) || ' ' AS padded
  FROM articles WHERE text IS NOT NULL)
SELECT p.word, CAST(count(d.doc_id) AS BIGINT) AS article_count
FROM phrases p LEFT JOIN docs d ON p.phrase <> '' AND contains(d.padded, ' ' || p.phrase || ' ')
GROUP BY p.word
