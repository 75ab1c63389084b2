-- with: R C N D SC
NB AS (SELECT item_a AS recipe_id, item_b AS neighbor_id, sim FROM SC UNION ALL SELECT item_b, item_a, sim FROM SC)
SELECT recipe_id, CAST(row_number() OVER (PARTITION BY recipe_id ORDER BY round(sim, 9) DESC, neighbor_id) AS INTEGER) AS rank, neighbor_id, sim
FROM NB WHERE recipe_id IN (SELECT recipe_id FROM holdout)
