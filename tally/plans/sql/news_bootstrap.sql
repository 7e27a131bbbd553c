-- news_bootstrap: DuckDB SQL over the input tables, used to check the Spark job.
SELECT user_id, regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS username, regexp_replace(password_hash, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS password_hash,
       coalesce(admin, false) AS admin
FROM users WHERE deleted = false
