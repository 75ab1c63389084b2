-- with: R C N D SC CSIG CCAND
S AS (SELECT SC.* FROM SC JOIN CCAND USING (item_a, item_b)),
P AS (SELECT h.user_id, nb.t AS recipe_id, sum(nb.sim * h.rating) / sum(nb.sim) AS prediction
      FROM R h JOIN (SELECT item_a AS j, item_b AS t, sim FROM S UNION ALL SELECT item_b, item_a, sim FROM S) nb
        ON nb.j = h.recipe_id
      WHERE nb.sim > 1e-9 AND NOT EXISTS (SELECT 1 FROM R x WHERE x.user_id = h.user_id AND x.recipe_id = nb.t)
      GROUP BY 1, 2)
SELECT user_id, CAST(rank AS INTEGER) AS rank, recipe_id, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, recipe_id) AS rank FROM P)
WHERE rank <= 5
