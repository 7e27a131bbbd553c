-- user_word_lists: DuckDB SQL over the input tables, used to check the Spark job.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY hit_count DESC, word_id) AS position,
       word_id, word, hit_count
FROM saved_words
