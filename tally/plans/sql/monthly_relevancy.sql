-- monthly_relevancy: DuckDB SQL over the input tables, used to check the Spark job.
WITH terms AS (
  SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL),
phrases AS (
  SELECT term, lower(array_to_string(regexp_extract_all(term, '[\p{L}\p{N}]+'), ' ')) AS phrase FROM terms),
docs AS (
  SELECT doc_id, CAST(date_trunc('month', published) AS DATE) AS month, ' ' || lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')) || ' ' AS padded
  FROM articles WHERE text IS NOT NULL AND published IS NOT NULL)
SELECT p.term, d.month, CAST(count(*) AS BIGINT) AS article_count
FROM phrases p JOIN docs d ON p.phrase <> '' AND contains(d.padded, ' ' || p.phrase || ' ')
GROUP BY p.term, d.month
