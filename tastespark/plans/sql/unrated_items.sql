-- with: R TOPU
SELECT u.user_id, i.recipe_id
FROM TOPU u, (SELECT DISTINCT recipe_id FROM R) i
WHERE NOT EXISTS (SELECT 1 FROM R x WHERE x.user_id = u.user_id AND x.recipe_id = i.recipe_id)
