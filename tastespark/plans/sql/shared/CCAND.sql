-- Candidate pairs of the centred signatures, one band of 20 planes.
SELECT a.recipe_id AS item_a, b.recipe_id AS item_b FROM CSIG a JOIN CSIG b ON a.s = b.s AND a.recipe_id < b.recipe_id
