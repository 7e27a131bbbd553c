-- saved_word_counts: DuckDB SQL over the input tables, used to check the Spark job.
SELECT u.user_id, CAST(count(s.word_id) AS BIGINT) AS saved_count
FROM users u LEFT JOIN saved_words s ON s.user_id = u.user_id
WHERE u.deleted = false
GROUP BY u.user_id
