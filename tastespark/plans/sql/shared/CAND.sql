-- Candidate pairs of SIG with one band of all 20 planes.
SELECT a.recipe_id AS item_a, b.recipe_id AS item_b, count(*) AS n_bands
FROM (SELECT recipe_id, list(sign ORDER BY plane) AS s FROM SIG GROUP BY 1) a
JOIN (SELECT recipe_id, list(sign ORDER BY plane) AS s FROM SIG GROUP BY 1) b
  ON a.s = b.s AND a.recipe_id < b.recipe_id
GROUP BY 1, 2
