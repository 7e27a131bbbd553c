-- resolve_transfer_receivers: DuckDB SQL over the input tables, used to check the Spark job.
WITH requests AS (
  SELECT DISTINCT ON (seq) * FROM money_requests),
transfers AS (
  SELECT seq, regexp_replace(replace(to_account, '-', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS digits
  FROM requests WHERE lower(regexp_replace(kind, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'transfer'),
readable AS (
  SELECT seq, TRY_CAST(digits AS BIGINT) AS to_account FROM transfers WHERE regexp_full_match(digits, '[0-9]+')),
owners AS (
  SELECT a.account_number, arg_max(regexp_replace(h.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), h.user_id) AS owner
  FROM accounts a JOIN holders h ON h.user_id = a.user_id GROUP BY a.account_number)
SELECT r.seq, r.to_account, coalesce(o.owner, '') AS username, coalesce(o.owner, '') <> '' AS found
FROM readable r LEFT JOIN owners o ON o.account_number = r.to_account
WHERE r.to_account IS NOT NULL
