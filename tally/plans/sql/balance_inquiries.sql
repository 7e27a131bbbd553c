-- balance_inquiries: DuckDB SQL over the input tables, used to check the Spark job.
WITH by_name AS (
  SELECT regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name, max(user_id) AS user_id FROM holders GROUP BY 1),
asks AS (
  SELECT seq, regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name FROM account_commands WHERE command = 'balance')
SELECT q.seq, q.name AS username, a.balance IS NOT NULL AS found, a.balance,
       CASE WHEN a.balance IS NOT NULL THEN CASE WHEN a.balance < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', CAST(abs(a.balance) AS DOUBLE)) END AS balance_text
FROM asks q LEFT JOIN by_name h ON h.name = q.name LEFT JOIN accounts a ON a.user_id = h.user_id
