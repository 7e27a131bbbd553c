-- month_keywords: DuckDB SQL over the input tables, used to check the Spark job.
WITH texts AS (
  SELECT doc_id, CAST(date_trunc('month', published) AS DATE) AS month,
         list_distinct(string_split(lower(array_to_string(regexp_extract_all(text, '[\p{L}\p{N}]+'), ' ')), ' ')) AS words
  FROM articles WHERE text IS NOT NULL AND published IS NOT NULL AND regexp_matches(text, '[\p{L}\p{N}]')),
months AS (SELECT month, count(*) AS m FROM texts GROUP BY month),
total AS (SELECT count(*) AS n FROM texts),
found AS (SELECT month, word, count(*) AS a FROM (SELECT month, unnest(words) AS word FROM texts) GROUP BY month, word),
words AS (SELECT word, sum(a) AS w FROM found GROUP BY word),
cells AS (
  SELECT month, word, a, m, CAST(w AS BIGINT) AS w, n, unnest([a, m - a, CAST(w AS BIGINT) - a, n - m - CAST(w AS BIGINT) + a]) AS o,
         unnest([m * CAST(w AS DOUBLE) / n, m * CAST(n - w AS DOUBLE) / n, (n - m) * CAST(w AS DOUBLE) / n, (n - m) * CAST(n - w AS DOUBLE) / n]) AS e
  FROM found JOIN months USING (month) JOIN words USING (word) CROSS JOIN total),
scores AS (
  SELECT month, word, any_value(a) AS article_count, round(2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END), 9) AS score
  FROM cells WHERE a * n > m * w GROUP BY month, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY score DESC, word) AS position FROM scores)
SELECT month, CAST(position AS INTEGER) AS position, word, article_count, score FROM ranked WHERE position <= 20
