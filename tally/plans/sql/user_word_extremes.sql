-- user_word_extremes: DuckDB SQL over the input tables, used to check the Spark job.
WITH bounds AS (
  SELECT user_id, max(hit_count) AS hi, min(hit_count) AS lo FROM saved_words GROUP BY user_id)
SELECT DISTINCT s.user_id, s.word, s.hit_count, 'most' AS extreme
FROM saved_words s JOIN bounds b USING (user_id) WHERE s.hit_count = b.hi
UNION ALL
SELECT DISTINCT s.user_id, s.word, s.hit_count, 'least' AS extreme
FROM saved_words s JOIN bounds b USING (user_id) WHERE s.hit_count = b.lo
