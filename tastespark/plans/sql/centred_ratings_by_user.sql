-- with: R
SELECT r.user_id, r.recipe_id, r.rating, r.rating - m.mean AS centred
FROM R r JOIN (SELECT user_id, avg(rating) AS mean FROM R GROUP BY user_id) m USING (user_id)
