-- with: R C N D SC
S AS (SELECT recipe_id FROM (SELECT recipe_id, count(*) AS n FROM R GROUP BY recipe_id ORDER BY n DESC, recipe_id LIMIT 40))
SELECT a.recipe_id AS item_a, b.recipe_id AS item_b, coalesce(s.sim, 0.0) AS sim
FROM S a JOIN S b ON a.recipe_id < b.recipe_id
LEFT JOIN SC s ON s.item_a = a.recipe_id AND s.item_b = b.recipe_id
