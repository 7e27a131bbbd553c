-- all_words: DuckDB SQL over the input tables, used to check the Spark job.
SELECT row_number() OVER (ORDER BY hit_count DESC, word_id) AS position, word_id, word, hit_count
FROM saved_words
