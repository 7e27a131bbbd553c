-- top_words_page: DuckDB SQL over the input tables, used to check the Spark job.
SELECT CAST(position AS INTEGER) AS position, word_id, word, hit_count
FROM (SELECT row_number() OVER (ORDER BY hit_count DESC, word_id) AS position, * FROM saved_words)
WHERE position <= 20
