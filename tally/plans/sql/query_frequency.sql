-- query_frequency: DuckDB SQL over the input tables, used to check the Spark job.
WITH per_word AS (
  SELECT word, count(*) AS saves, count(DISTINCT user_id) AS users FROM saved_words GROUP BY word)
SELECT word, saves, users,
       saves = (SELECT max(saves) FROM per_word) AS most,
       saves = (SELECT min(saves) FROM per_word) AS least
FROM per_word
