-- Ratings from the short-layout line export, repeated pairs averaged.
SELECT user_id, recipe_id, avg(rating) AS rating FROM VALID
WHERE starts_with(file, 'interactions_raw-') GROUP BY 1, 2
