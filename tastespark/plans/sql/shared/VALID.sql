-- Valid lines of both layouts, typed.
SELECT file, line_no, indexed, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS recipe_id,
       CASE WHEN indexed THEN CAST(f[6] AS BIGINT) END AS recipe_index,
       CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS rated_on,
       CAST(f[4] AS DOUBLE) AS rating
FROM CHECKED WHERE NOT is_header AND reason IS NULL
