-- set_balances: DuckDB SQL over the input tables, used to check the Spark job.
SELECT a.user_id, a.account_number,
       coalesce((SELECT arg_max(u.balance, u.seq) FROM balance_updates u WHERE u.user_id = a.user_id), a.balance) AS balance
FROM accounts a
