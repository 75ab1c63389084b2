-- with: R C N D SC CSIG CCAND
S AS (SELECT SC.* FROM SC JOIN CCAND USING (item_a, item_b)),
P AS (SELECT t.user_id, t.recipe_id, sum(s.sim * j.rating) / sum(s.sim) AS prediction
      FROM R t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
      JOIN S s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
      WHERE s.sim > 1e-9 GROUP BY 1, 2),
E AS (SELECT P.user_id, P.prediction - r.rating AS e FROM P JOIN R r USING (user_id, recipe_id))
SELECT u.user_id, count(*) AS n_rated, (SELECT count(*) FROM CCAND) AS n_candidates,
       (SELECT count(*) FROM E WHERE E.user_id = u.user_id) AS n_predicted,
       (SELECT sqrt(avg(e * e)) FROM E WHERE E.user_id = u.user_id) AS rmse,
       (SELECT avg(abs(e)) FROM E WHERE E.user_id = u.user_id) AS mae
FROM R u GROUP BY u.user_id
