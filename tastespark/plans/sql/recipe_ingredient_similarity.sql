-- with: TOK
S AS (SELECT recipe_id, recipe_index, list_distinct(tokens) AS s FROM TOK WHERE len(list_distinct(tokens)) > 0),
Q AS (SELECT recipe_id FROM recipe_tokens ORDER BY recipe_index DESC, recipe_id LIMIT 20),
X AS (SELECT recipe_id, len(s) AS n, unnest(s) AS token FROM S)
SELECT a.recipe_id, b.recipe_id AS other_id, count(*) AS n_shared, count(*) / sqrt(a.n * b.n) AS sim
FROM X a JOIN X b ON a.token = b.token AND a.recipe_id <> b.recipe_id
WHERE a.recipe_id IN (SELECT recipe_id FROM Q)
GROUP BY a.recipe_id, b.recipe_id, a.n, b.n
