-- with: TOK
U AS (SELECT DISTINCT recipe_id, unnest(tokens) AS token FROM TOK),
NM AS (SELECT DISTINCT ingredient_id, name FROM ingredients)
SELECT u.token, u.ingredient_id, NM.name, u.n_recipes FROM (
  SELECT token, CASE WHEN regexp_full_match(token, '[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS ingredient_id,
         count(*) AS n_recipes FROM U GROUP BY token) u
LEFT JOIN NM ON NM.ingredient_id = u.ingredient_id
