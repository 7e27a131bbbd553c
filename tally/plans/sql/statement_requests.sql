-- statement_requests: DuckDB SQL over the input tables, used to check the Spark job.
WITH imported AS (
  SELECT entry_id, user_id, transaction_type, time,
         CASE WHEN regexp_full_match(plain, '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(plain AS DECIMAL(18,2)) END AS amount
  FROM (SELECT *, replace(regexp_replace(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^\$', ''), ',', '') AS plain FROM ledger_entries)),
signed AS (
  SELECT *, CASE WHEN transaction_type IN ('deposit', 'deposit(initial)', 'transfer(received)') THEN amount
                 ELSE -amount END AS signed_amount
  FROM imported),
by_name AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS user_id FROM holders GROUP BY 1),
numbered AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY entry_id) AS number, entry_id, transaction_type,
         signed_amount
  FROM signed),
asks AS (
  SELECT c.seq, h.user_id FROM account_commands c JOIN by_name h ON h.name = regexp_replace(c.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
  WHERE c.command = 'history')
SELECT q.seq, n.user_id, n.number, n.entry_id, n.transaction_type, n.signed_amount
FROM asks q JOIN numbered n ON n.user_id = q.user_id
