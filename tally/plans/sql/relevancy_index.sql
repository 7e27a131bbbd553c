-- relevancy_index: DuckDB SQL over the input tables, used to check the Spark job.
WITH words AS (
  SELECT DISTINCT doc_id, CAST(date_trunc('month', published) AS DATE) AS month,
         unnest(string_split(lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')), ' ')) AS word
  FROM articles)
SELECT word, month, count(*) AS article_count FROM words WHERE word <> '' GROUP BY word, month
