-- with: R C
SELECT user_id, recipe_id, rating, c AS centred FROM C
