-- orphan_saved_words: DuckDB SQL over the input tables, used to check the Spark job.
SELECT s.word_id, s.user_id, s.word, s.hit_count,
       CASE WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN u.deleted IS NULL THEN 'unmarked_user'
            ELSE 'deleted_user' END AS reason
FROM saved_words s LEFT JOIN users u ON u.user_id = s.user_id
WHERE u.user_id IS NULL OR u.deleted IS NULL OR u.deleted
