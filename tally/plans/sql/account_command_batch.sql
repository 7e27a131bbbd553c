-- account_command_batch: DuckDB SQL over the input tables, used to check the Spark job.
WITH by_name AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS user_id FROM holders GROUP BY 1),
opens AS (
  SELECT c.seq, c.command, regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, CASE
    WHEN regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS NULL OR regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' OR c.secret IS NULL OR c.balance IS NULL THEN 'invalid'
    WHEN h.user_id IS NOT NULL THEN 'name_taken' END AS pre
  FROM account_commands c LEFT JOIN by_name h ON h.name = regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  WHERE c.command = 'open'),
decided AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN seq = min(seq) FILTER (WHERE pre IS NULL) OVER (PARTITION BY name) THEN 'ok'
                 ELSE 'conflict' END AS status
  FROM opens),
numbered AS (
  SELECT seq, command, status,
         CASE WHEN status = 'ok' THEN row_number() OVER (PARTITION BY status = 'ok' ORDER BY seq) END AS n
  FROM decided),
closes AS (
  SELECT c.seq, c.command, h.user_id, a.account_number
  FROM account_commands c LEFT JOIN by_name h ON h.name = regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  LEFT JOIN accounts a ON a.user_id = h.user_id
  WHERE c.command = 'close')
SELECT seq, command, status,
       n + (SELECT coalesce(max(m), 0) FROM (SELECT max(user_id) AS m FROM holders
                                             UNION ALL SELECT max(user_id) AS m FROM accounts)) AS user_id,
       n + (SELECT coalesce(max(account_number), 0) FROM accounts) AS account_number
FROM numbered
UNION ALL
SELECT seq, command,
       CASE WHEN user_id IS NULL THEN 'unknown_user'
            WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 'ok' ELSE 'conflict' END AS status,
       user_id, account_number
FROM closes
