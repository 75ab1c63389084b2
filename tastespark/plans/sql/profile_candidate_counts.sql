-- with: LINES CHECKED VALID IR NUT
V AS (SELECT user_id, recipe_id, 'date' AS profile, ['rating', 'date'] AS dims,
             [rating, CAST(day(rated_on) + 32 * month(rated_on) + 1000 * year(rated_on) AS DOUBLE)] AS v
      FROM IR WHERE rated_on IS NOT NULL
      UNION ALL SELECT i.user_id, i.recipe_id, 'nutrition', ['rating', 'f1', 'f2', 'f3', 'f4', 'f5', 'f6', 'f7'], list_concat([i.rating], n.features)
      FROM IR i JOIN NUT n USING (recipe_id)),
D AS (SELECT user_id, recipe_id, profile, unnest(dims) AS dim, unnest(v) AS value FROM V),
G AS (SELECT user_id, recipe_id, profile, p,
             sign(round(sum(CASE WHEN substr(md5('42:' || p || ':' || dim), 1, 1) < '8' THEN value ELSE -value END), 9)) AS s
      FROM D, range(20) t(p) GROUP BY ALL),
B AS (SELECT user_id, profile, recipe_id, list(s ORDER BY p) AS bucket FROM G GROUP BY ALL),
C AS (SELECT user_id, profile, bucket, count(*) AS c FROM B GROUP BY ALL)
SELECT user_id, profile, CAST(sum(c) AS BIGINT) AS n_recipes, CAST(sum(c * (c - 1) // 2) AS BIGINT) AS n_candidates FROM C GROUP BY 1, 2
