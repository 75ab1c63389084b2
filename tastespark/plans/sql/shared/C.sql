-- Item-centred ratings.
SELECT r.user_id, r.recipe_id, r.rating, r.rating - m.mean AS c
FROM R r JOIN (SELECT recipe_id, avg(rating) AS mean FROM R GROUP BY recipe_id) m USING (recipe_id)
