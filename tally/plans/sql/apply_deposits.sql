-- apply_deposits: DuckDB SQL over the input tables, used to check the Spark job.
WITH requests AS (
  SELECT DISTINCT ON (seq) * FROM money_requests),
typed AS (
  SELECT seq, ts, user_id, lower(regexp_replace(kind, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS kind, regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS amount_text,
         CASE WHEN lower(regexp_replace(kind, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) = 'transfer' THEN regexp_replace(replace(to_account, '-', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS account_text
  FROM requests),
parsed AS (
  SELECT seq, ts, user_id, kind,
         CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN round_even(abs(TRY_CAST(amount_text AS DECIMAL(38,18))), 2) END AS wide,
         CASE WHEN regexp_full_match(account_text, '[0-9]+') THEN TRY_CAST(account_text AS BIGINT) END AS to_account
  FROM typed),
cleaned AS (
  SELECT seq, ts, user_id, kind,
         CASE WHEN wide < 10000000000000000 THEN CAST(wide AS DECIMAL(18,2)) END AS amount, to_account
  FROM parsed),
flagged AS (
  SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('deposit', 'withdraw', 'transfer') THEN 'bad_kind'
                 WHEN amount IS NULL THEN 'bad_amount'
                 WHEN kind = 'transfer' AND to_account IS NULL THEN 'bad_account' END AS problem
  FROM cleaned),
deposits AS (
  SELECT user_id, sum(amount) AS total FROM flagged WHERE kind = 'deposit' AND amount IS NOT NULL GROUP BY user_id)
SELECT a.user_id, a.account_number, CAST(a.balance + coalesce(d.total, 0) AS DECIMAL(18,2)) AS balance
FROM accounts a LEFT JOIN deposits d ON d.user_id = a.user_id
