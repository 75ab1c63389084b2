-- with: TOK
V AS (SELECT DISTINCT unnest(tokens) AS token FROM TOK)
SELECT token, (SELECT count(*) FROM V) AS vocabulary_size FROM V
