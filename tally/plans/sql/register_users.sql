-- register_users: DuckDB SQL over the input tables, used to check the Spark job.
WITH active AS (
  SELECT * FROM users WHERE deleted = false),
commands AS (
  SELECT seq, actor_id, lower(regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name, secret, admin FROM user_commands WHERE command = 'register'),
judged AS (
  SELECT c.*, CASE
    WHEN c.name IS NULL OR c.name = '' OR c.secret IS NULL THEN 'invalid'
    WHEN c.admin = true AND NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = c.actor_id AND a.admin = true) THEN 'not_allowed'
    WHEN EXISTS (SELECT 1 FROM active a WHERE regexp_replace(a.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = c.name) THEN 'name_taken' END AS pre
  FROM commands c),
decided AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY name) THEN 'ok'
                 ELSE 'conflict' END AS status
  FROM judged)
SELECT seq, name AS username, status,
       CASE WHEN status = 'ok' THEN (SELECT coalesce(max(user_id), 0) FROM users)
            + row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS user_id
FROM decided
