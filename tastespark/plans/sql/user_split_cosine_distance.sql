-- with: R
V2 AS (SELECT user_id, recipe_id, CAST(rating AS DOUBLE) AS rating FROM holdout),
N1 AS (SELECT user_id, sqrt(sum(rating * rating)) AS n1 FROM R GROUP BY user_id),
N2 AS (SELECT user_id, sqrt(sum(rating * rating)) AS n2 FROM V2 GROUP BY user_id),
DT AS (SELECT a.user_id, sum(a.rating * b.rating) AS dot FROM R a JOIN V2 b USING (user_id, recipe_id) GROUP BY 1)
SELECT n1.user_id, CASE WHEN n1 * n2 = 0 THEN 1.0 ELSE 1.0 - coalesce(dot, 0) / (n1 * n2) END AS distance
FROM N1 n1 JOIN N2 n2 USING (user_id) LEFT JOIN DT USING (user_id)
