-- Raw cosine of co-rated pairs.
SELECT d.item_a, d.item_b,
       CASE WHEN na.norm_raw * nb.norm_raw = 0 THEN 0.0 ELSE d.dot_raw / (na.norm_raw * nb.norm_raw) END AS sim
FROM D d JOIN N na ON na.recipe_id = d.item_a JOIN N nb ON nb.recipe_id = d.item_b
