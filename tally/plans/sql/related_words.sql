-- related_words: DuckDB SQL over the input tables, used to check the Spark job.
WITH saves AS (SELECT DISTINCT user_id, word FROM saved_words),
savers AS (SELECT word, count(*) AS n FROM saves GROUP BY word),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, count(*) AS users_both
  FROM saves a JOIN saves b ON a.user_id = b.user_id AND a.word < b.word GROUP BY 1, 2)
SELECT word_a, word_b, users_both, a.n + b.n - users_both AS users_either
FROM pairs JOIN savers a ON a.word = word_a JOIN savers b ON b.word = word_b
