-- with: TOK
SELECT recipe_id, tokens FROM TOK
