-- Predictions of unrated recipes from positive smoothed similarities.
SELECT h.user_id, nb.t AS recipe_id, sum(nb.sim * h.rating) / sum(nb.sim) AS prediction
FROM R h JOIN (SELECT item_a AS j, item_b AS t, sim FROM SS UNION ALL SELECT item_b, item_a, sim FROM SS) nb
  ON nb.j = h.recipe_id
WHERE nb.sim > 1e-9
  AND NOT EXISTS (SELECT 1 FROM R x WHERE x.user_id = h.user_id AND x.recipe_id = nb.t)
GROUP BY 1, 2
