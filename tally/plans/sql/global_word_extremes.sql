-- global_word_extremes: DuckDB SQL over the input tables, used to check the Spark job.
SELECT DISTINCT word, hit_count, 'most' AS extreme FROM saved_words
WHERE hit_count = (SELECT max(hit_count) FROM saved_words)
UNION ALL
SELECT DISTINCT word, hit_count, 'least' AS extreme FROM saved_words
WHERE hit_count = (SELECT min(hit_count) FROM saved_words)
