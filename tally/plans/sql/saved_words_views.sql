-- saved_words_views: DuckDB SQL over the input tables, used to check the Spark job.
WITH active AS (
  SELECT * FROM users WHERE deleted = false),
commands AS (
  SELECT c.seq, c.actor_id, coalesce(a.admin, false) AS is_admin, lower(regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name
  FROM user_commands c JOIN active a ON a.user_id = c.actor_id
  WHERE c.command = 'view_words'),
named AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS uid FROM active GROUP BY 1),
scoped AS (
  SELECT c.seq,
         CASE WHEN NOT c.is_admin THEN c.actor_id WHEN c.name IS NULL THEN NULL ELSE n.uid END AS scope_user,
         c.is_admin AND c.name IS NULL AS all_rows
  FROM commands c LEFT JOIN named n ON n.name = c.name),
visible AS (
  SELECT s.seq, w.* FROM scoped s JOIN saved_words w ON s.all_rows OR w.user_id = s.scope_user),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seq ORDER BY hit_count DESC, word_id) AS position FROM visible)
SELECT seq, CAST(position AS INTEGER) AS position, word_id, user_id, word, hit_count
FROM ranked WHERE position <= 20
