-- directory_name_clashes: DuckDB SQL over the input tables, used to check the Spark job.
SELECT lower(regexp_replace(username, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS username, count(*) AS holders, list_sort(list(user_id)) AS user_ids
FROM users WHERE deleted = false
GROUP BY 1 HAVING count(*) >= 2
