-- rename_users: DuckDB SQL over the input tables, used to check the Spark job.
WITH active AS (
  SELECT * FROM users WHERE deleted = false),
judged AS (
  SELECT c.seq, c.actor_id, lower(regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name, CASE
    WHEN a.user_id IS NULL THEN 'unknown_user'
    WHEN c.secret IS NULL OR sha256(regexp_replace(c.secret, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) <> regexp_replace(a.password_hash, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') THEN 'wrong_secret'
    WHEN lower(regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) IS NULL OR lower(regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = '' THEN 'invalid'
    WHEN EXISTS (SELECT 1 FROM active b WHERE regexp_replace(b.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = lower(regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) THEN 'name_taken' END AS pre
  FROM user_commands c LEFT JOIN active a ON a.user_id = c.actor_id
  WHERE c.command = 'rename'),
per_actor AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY actor_id) THEN NULL
                 ELSE 'conflict' END AS pre2
  FROM judged),
per_name AS (
  SELECT *, CASE WHEN pre2 IS NOT NULL THEN pre2
                 WHEN seq = min(seq) FILTER (WHERE pre2 IS NULL) OVER (PARTITION BY name) THEN 'ok'
                 ELSE 'conflict' END AS status
  FROM per_actor)
SELECT seq, actor_id AS user_id, status, name AS username FROM per_name
