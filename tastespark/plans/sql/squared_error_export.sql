-- with: LINES CHECKED VALID LR
R AS (SELECT user_id, recipe_id, rating FROM LR)
-- then: C N D SS
P AS (SELECT t.user_id, t.recipe_id, sum((s.sim + 1) / 2 * j.rating) / sum((s.sim + 1) / 2) AS prediction
      FROM R t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
      JOIN SS s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
      WHERE (s.sim + 1) / 2 > 1e-9 GROUP BY 1, 2)
SELECT p.user_id, p.recipe_id, p.prediction, r.rating, (p.prediction - r.rating) * (p.prediction - r.rating) AS sq_error
FROM P p JOIN R r USING (user_id, recipe_id)
