-- word_hit_drift: DuckDB SQL over the input tables, used to check the Spark job.
WITH latest AS (
  SELECT word, max(word_id) AS last_word_id, arg_max(hit_count, word_id) AS saved_hit_count
  FROM saved_words GROUP BY word),
phrases AS (
  SELECT word, lower(array_to_string(regexp_extract_all(word, '[\p{L}\p{N}]+'), ' ')) AS phrase FROM latest),
docs AS (
  SELECT doc_id, ' ' || lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')) || ' ' AS padded
  FROM articles WHERE text IS NOT NULL)
SELECT l.word, l.last_word_id, l.saved_hit_count, CAST(count(d.doc_id) AS BIGINT) AS article_count
FROM latest l JOIN phrases p ON p.word = l.word
LEFT JOIN docs d ON p.phrase <> '' AND contains(d.padded, ' ' || p.phrase || ' ')
GROUP BY l.word, l.last_word_id, l.saved_hit_count
