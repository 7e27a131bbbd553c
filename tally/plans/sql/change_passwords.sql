-- change_passwords: DuckDB SQL over the input tables, used to check the Spark job.
WITH active AS (
  SELECT * FROM users WHERE deleted = false),
judged AS (
  SELECT c.seq, c.actor_id, c.new_secret, CASE
    WHEN a.user_id IS NULL THEN 'unknown_user'
    WHEN c.secret IS NULL OR sha256(regexp_replace(c.secret, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> regexp_replace(a.password_hash, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'wrong_secret'
    WHEN c.new_secret IS NULL THEN 'invalid' END AS pre
  FROM user_commands c LEFT JOIN active a ON a.user_id = c.actor_id
  WHERE c.command = 'change_password'),
decided AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY actor_id) THEN 'ok'
                 ELSE 'conflict' END AS status
  FROM judged)
SELECT seq, actor_id AS user_id, status,
       CASE WHEN status = 'ok' THEN sha256(regexp_replace(new_secret, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS password_hash
FROM decided
