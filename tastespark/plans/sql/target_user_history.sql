-- with: R
SELECT user_id, recipe_id, rating FROM R
