-- Signatures of centred values for 20 planes, seed 42, one list per recipe.
SELECT recipe_id, list(sign ORDER BY plane) AS s FROM (
  SELECT c.recipe_id, p AS plane,
         CAST(sign(round(sum(CASE WHEN substr(md5('42:' || p || ':' || c.user_id), 1, 1) < '8'
                                  THEN 1.0 ELSE -1.0 END * c.c), 9)) AS INTEGER) AS sign
  FROM C c, range(20) t(p) GROUP BY 1, 2) GROUP BY 1
