-- with: R C N D SC NUT
HO AS (SELECT user_id, recipe_id, CAST(rating AS DOUBLE) AS rating FROM holdout),
W AS (SELECT unnest([0.0, 0.25, 0.5, 0.75, 1.0])::DOUBLE AS weight),
L AS (SELECT recipe_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM NUT),
P AS (SELECT t.user_id, t.recipe_id, t.rating, j.rating AS r, coalesce(s.sim, 0) AS c,
        CASE WHEN a.norm * b.norm > 0 THEN list_sum(list_transform(list_zip(a.features, b.features), lambda z: z[1] * z[2])) / (a.norm * b.norm) ELSE 0 END AS f
      FROM HO t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
      LEFT JOIN SC s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
      LEFT JOIN L a ON a.recipe_id = t.recipe_id LEFT JOIN L b ON b.recipe_id = j.recipe_id),
B AS (SELECT weight, user_id, recipe_id, rating, r, (1 - weight) * c + weight * f AS blend FROM P, W),
Q AS (SELECT weight, sum(blend * r) / sum(blend) - rating AS e FROM B WHERE blend > 1e-9 GROUP BY weight, user_id, recipe_id, rating)
SELECT W.weight, (SELECT count(*) FROM HO) AS n_holdout, count(e) AS n_predicted, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM W LEFT JOIN Q USING (weight) GROUP BY 1
