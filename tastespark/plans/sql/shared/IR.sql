-- Indexed-layout ratings keyed by recipe_id: mean rating and latest date per pair.
SELECT user_id, recipe_id, avg(rating) AS rating, max(rated_on) AS rated_on FROM VALID
WHERE starts_with(file, 'interactions_train-') GROUP BY 1, 2
