-- bank_login_audit: DuckDB SQL over the input tables, used to check the Spark job.
WITH attempts AS (
  SELECT DISTINCT ON (seq) * FROM login_attempts),
candidates AS (
  SELECT 'news' AS service, regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS login_key, max(user_id) AS uid,
         arg_max(regexp_replace(password_hash, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), user_id) AS stored
  FROM users WHERE deleted = false GROUP BY 2
  UNION ALL
  SELECT 'bank' AS service, username AS login_key, max(user_id) AS uid, arg_max(password_hash, user_id) AS stored
  FROM holders GROUP BY 2),
judged AS (
  SELECT a.*, c.uid,
         coalesce(c.stored = CASE WHEN a.service = 'news' THEN sha256(regexp_replace(a.secret, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) ELSE sha256(a.secret) END,
                  false) AS ok
  FROM attempts a LEFT JOIN candidates c
    ON c.service = a.service
   AND c.login_key = CASE WHEN a.service = 'news' THEN lower(regexp_replace(a.username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) ELSE a.username END),
verified AS (
  SELECT seq, ts, client_id, service, username, ok, CASE WHEN ok THEN uid END AS user_id FROM judged),
runs AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END)
              OVER (PARTITION BY service, client_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run
  FROM verified),
failures AS (
  SELECT *, row_number() OVER (PARTITION BY service, client_id, run ORDER BY seq) AS nth
  FROM runs WHERE NOT ok),
lockouts AS (
  SELECT seq, service, client_id, ts, ts + INTERVAL 10 SECOND AS locked_until FROM failures WHERE nth % 3 = 0)
SELECT v.seq, v.ts, v.client_id, v.username, v.ok, l.locked_until
FROM verified v LEFT JOIN lockouts l USING (seq)
WHERE v.service = 'bank'
