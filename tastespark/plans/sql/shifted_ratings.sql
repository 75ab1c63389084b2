-- with: R
SELECT user_id, recipe_id, rating - 1 AS rating FROM R
