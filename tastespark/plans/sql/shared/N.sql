-- Raw and centred norms per recipe.
SELECT recipe_id, sqrt(sum(rating * rating)) AS norm_raw, sqrt(sum(c * c)) AS norm_c FROM C GROUP BY recipe_id
