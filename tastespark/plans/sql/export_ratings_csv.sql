-- with: R
SELECT user_id, recipe_id, rated_on, rating FROM R
