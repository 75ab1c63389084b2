-- with: NUT
Q AS (SELECT recipe_id FROM (SELECT DISTINCT recipe_id, submitted FROM recipes)
      ORDER BY submitted DESC, recipe_id LIMIT 20)
SELECT a.recipe_id, b.recipe_id AS other_id,
  CASE WHEN sqrt(list_sum(list_transform(a.features, lambda x: x * x))) = 0
         OR sqrt(list_sum(list_transform(b.features, lambda x: x * x))) = 0 THEN 0.0
       ELSE list_sum(list_transform(list_zip(a.features, b.features), lambda z: z[1] * z[2]))
            / (sqrt(list_sum(list_transform(a.features, lambda x: x * x))) * sqrt(list_sum(list_transform(b.features, lambda x: x * x))))
  END AS sim
FROM NUT a JOIN NUT b ON a.recipe_id <> b.recipe_id
WHERE a.recipe_id IN (SELECT recipe_id FROM Q)
