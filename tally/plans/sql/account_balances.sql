-- account_balances: DuckDB SQL over the input tables, used to check the Spark job.
SELECT h.user_id, regexp_replace(h.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS username, a.balance, CASE WHEN a.balance < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', CAST(abs(a.balance) AS DOUBLE)) AS balance_text
FROM holders h JOIN accounts a ON a.user_id = h.user_id
