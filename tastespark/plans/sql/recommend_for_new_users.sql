-- with: R NUT
L AS (SELECT recipe_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM NUT),
H AS (SELECT * FROM holdout WHERE user_id NOT IN (SELECT user_id FROM R)),
P AS (SELECT h.user_id, t.recipe_id, h.rating,
        CASE WHEN t.norm * j.norm > 0 THEN list_sum(list_transform(list_zip(t.features, j.features), lambda z: z[1] * z[2])) / (t.norm * j.norm) ELSE 0 END AS sim
      FROM H h JOIN L j USING (recipe_id) CROSS JOIN L t),
S AS (SELECT user_id, recipe_id, sum(sim * rating) / sum(sim) AS prediction, sum(sim) AS similarity
      FROM P WHERE sim > 1e-9 AND NOT EXISTS (SELECT 1 FROM H x WHERE x.user_id = P.user_id AND x.recipe_id = P.recipe_id) GROUP BY 1, 2),
K AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, round(similarity, 9) DESC, recipe_id) AS INTEGER) AS rank FROM S)
SELECT user_id, rank, recipe_id, prediction, similarity FROM K WHERE rank <= 5
