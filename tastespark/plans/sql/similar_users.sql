-- with: R TOPU
UC AS (SELECT r.user_id, r.recipe_id, r.rating - m.mean AS c
       FROM R r JOIN (SELECT user_id, avg(rating) AS mean FROM R GROUP BY user_id) m USING (user_id)),
UN AS (SELECT user_id, sqrt(sum(c * c)) AS norm FROM UC GROUP BY user_id)
SELECT a.user_id, b.user_id AS other_id,
       CASE WHEN na.norm * nb.norm = 0 THEN 0.0 ELSE sum(a.c * b.c) / (na.norm * nb.norm) END AS sim
FROM UC a JOIN UC b ON a.recipe_id = b.recipe_id AND a.user_id <> b.user_id
JOIN UN na ON na.user_id = a.user_id JOIN UN nb ON nb.user_id = b.user_id
WHERE a.user_id IN (SELECT user_id FROM TOPU)
GROUP BY a.user_id, b.user_id, na.norm, nb.norm
