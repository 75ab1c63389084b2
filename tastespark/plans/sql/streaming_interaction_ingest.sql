SELECT DISTINCT user_id, recipe_id, rated_on, rating, review, logged_at FROM interactions
WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0
