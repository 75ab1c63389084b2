-- with: R C N D SC PRATED
SELECT p.user_id, p.recipe_id, p.prediction, r.rating, abs(p.prediction - r.rating) AS abs_error,
       (p.prediction - r.rating) * (p.prediction - r.rating) AS sq_error
FROM PRATED p JOIN R r USING (user_id, recipe_id)
