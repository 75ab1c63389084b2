-- with: R C N D SR SIG30 BANDS
M AS (SELECT a.P, a.recipe_id AS item_a, b.recipe_id AS item_b
      FROM BANDS a JOIN BANDS b ON a.P = b.P AND a.B = b.B AND a.band = b.band AND a.bucket = b.bucket
       AND a.recipe_id < b.recipe_id WHERE a.B = 1 GROUP BY 1, 2, 3),
S AS (SELECT M.P, SR.* FROM M JOIN SR USING (item_a, item_b)),
P AS (SELECT s.P, t.user_id, t.recipe_id, sum(s.sim * j.rating) / sum(s.sim) AS prediction
      FROM R t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
      JOIN S s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
      WHERE s.sim > 1e-9 GROUP BY 1, 2, 3),
E AS (SELECT P.P, P.prediction - r.rating AS e FROM P JOIN R r USING (user_id, recipe_id))
SELECT CAST(k.P AS INTEGER) AS n_planes, count(E.e) AS n, sqrt(avg(E.e * E.e)) AS rmse, avg(abs(E.e)) AS mae
FROM range(5, 31, 5) k(P) LEFT JOIN E ON E.P = k.P GROUP BY k.P
