-- In-sample predictions of every rating from the user's other ratings (centred cosine).
SELECT t.user_id, t.recipe_id, sum(s.sim * j.rating) / sum(s.sim) AS prediction
FROM R t JOIN R j ON j.user_id = t.user_id AND j.recipe_id <> t.recipe_id
JOIN SC s ON s.item_a = least(t.recipe_id, j.recipe_id) AND s.item_b = greatest(t.recipe_id, j.recipe_id)
WHERE s.sim > 1e-9
GROUP BY 1, 2
