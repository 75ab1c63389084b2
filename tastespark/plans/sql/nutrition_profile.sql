-- with: R NUT
J AS (SELECT r.user_id, r.recipe_id, r.rating, n.features FROM R r JOIN NUT n USING (recipe_id))
SELECT user_id, recipe_id, 'rating' AS dim, rating AS value FROM J
UNION ALL
SELECT user_id, recipe_id, 'f' || i, features[i] FROM J, range(1, 8) t(i)
