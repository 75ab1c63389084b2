-- Per-user cosine of profile vectors V(user_id, recipe_id, rating, v), in-sample predictions.
SELECT t.user_id, t.recipe_id, t.rating,
       sum(s.sim * s.rj) / sum(s.sim) AS prediction
FROM V t LEFT JOIN (
  SELECT a.user_id, a.recipe_id, b.rating AS rj,
         CASE WHEN sqrt(list_sum(list_transform(a.v, lambda x: x * x))) * sqrt(list_sum(list_transform(b.v, lambda x: x * x))) = 0
              THEN 0.0
              ELSE list_sum(list_transform(list_zip(a.v, b.v), lambda z: z[1] * z[2]))
                   / (sqrt(list_sum(list_transform(a.v, lambda x: x * x))) * sqrt(list_sum(list_transform(b.v, lambda x: x * x))))
         END AS sim
  FROM V a JOIN V b ON a.user_id = b.user_id AND a.recipe_id <> b.recipe_id) s
  ON s.user_id = t.user_id AND s.recipe_id = t.recipe_id AND s.sim > 1e-9
GROUP BY 1, 2, 3
