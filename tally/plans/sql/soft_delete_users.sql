-- soft_delete_users: DuckDB SQL over the input tables, used to check the Spark job.
WITH active AS (
  SELECT * FROM users WHERE deleted = false),
targets AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS target_id FROM active GROUP BY 1),
commands AS (
  SELECT seq, actor_id, lower(regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name FROM user_commands WHERE command = 'delete'),
judged AS (
  SELECT c.seq, c.actor_id, t.target_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM active a WHERE a.user_id = c.actor_id AND a.admin = true) THEN 'not_allowed'
    WHEN t.target_id IS NULL THEN 'unknown_user'
    WHEN t.target_id = c.actor_id THEN 'self' END AS pre
  FROM commands c LEFT JOIN targets t ON t.name = c.name)
SELECT seq, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY target_id) THEN 'ok'
                 ELSE 'conflict' END AS status, target_id
FROM judged
