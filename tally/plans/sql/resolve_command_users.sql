-- resolve_command_users: DuckDB SQL over the input tables, used to check the Spark job.
WITH by_name AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS user_id FROM holders GROUP BY 1)
SELECT c.seq, coalesce(h.user_id, -1) AS user_id,
       CASE WHEN h.user_id IS NULL THEN 0 ELSE coalesce(a.account_number, 0) END AS account_number,
       h.user_id IS NOT NULL AS found
FROM account_commands c LEFT JOIN by_name h ON h.name = regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
LEFT JOIN accounts a ON a.user_id = h.user_id
