-- Centred cosine of co-rated pairs.
SELECT d.item_a, d.item_b,
       CASE WHEN na.norm_c * nb.norm_c = 0 THEN 0.0 ELSE d.dot / (na.norm_c * nb.norm_c) END AS sim
FROM D d JOIN N na ON na.recipe_id = d.item_a JOIN N nb ON nb.recipe_id = d.item_b
