-- latest_term_hits: DuckDB SQL over the input tables, used to check the Spark job.
WITH replies AS (
  SELECT DISTINCT ON (seq) * FROM search_responses),
objects AS (
  SELECT *, CASE WHEN CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' THEN body END AS obj
  FROM replies),
fields AS (
  SELECT *, CASE WHEN json_type(obj, '$.status') = 'VARCHAR' THEN json_extract_string(obj, '$.status') END AS status,
         CASE WHEN json_type(obj, '$.code') = 'VARCHAR' THEN json_extract_string(obj, '$.code') END AS error_code,
         CASE WHEN json_type(obj, '$.totalResults') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(obj, '$.totalResults') AS BIGINT) END AS total
  FROM objects),
parsed AS (
  SELECT seq, ts, user_id, term, save, status, CASE WHEN status = 'ok' THEN total END AS hit_count, error_code
  FROM fields)
SELECT term, max(seq) AS seq, arg_max(hit_count, seq) AS hit_count, count(*) AS replies
FROM parsed WHERE hit_count IS NOT NULL GROUP BY term
