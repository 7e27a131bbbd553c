-- account_holder_mismatches: DuckDB SQL over the input tables, used to check the Spark job.
SELECT 'holder_without_account' AS issue, h.user_id, CAST(NULL AS BIGINT) AS account_number
FROM holders h WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = h.user_id)
UNION ALL
SELECT 'account_without_holder' AS issue, a.user_id, a.account_number
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.user_id = a.user_id)
