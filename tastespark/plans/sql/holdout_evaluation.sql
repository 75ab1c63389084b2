-- with: R C N D SC
HO AS (SELECT user_id, recipe_id, CAST(rating AS DOUBLE) AS rating FROM holdout),
P AS (SELECT t.user_id, t.recipe_id, sum(s.sim * j.rating) / sum(s.sim) AS prediction
      FROM HO t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
      JOIN SC s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
      WHERE s.sim > 1e-9 GROUP BY 1, 2),
E AS (SELECT p.prediction - h.rating AS e FROM P p JOIN HO h USING (user_id, recipe_id))
SELECT (SELECT count(*) FROM HO) AS n_holdout, count(*) AS n_predicted, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae FROM E
