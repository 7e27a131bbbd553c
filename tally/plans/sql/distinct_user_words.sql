-- distinct_user_words: DuckDB SQL over the input tables, used to check the Spark job.
SELECT DISTINCT user_id, word, hit_count FROM saved_words
