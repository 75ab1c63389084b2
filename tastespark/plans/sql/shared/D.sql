-- Centred and raw dot products of co-rated recipe pairs.
SELECT a.recipe_id AS item_a, b.recipe_id AS item_b, sum(a.c * b.c) AS dot,
       sum(a.rating * b.rating) AS dot_raw, count(*) AS n_common
FROM C a JOIN C b ON a.user_id = b.user_id AND a.recipe_id < b.recipe_id
GROUP BY 1, 2
