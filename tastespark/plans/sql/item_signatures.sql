-- with: R SIG
SELECT recipe_id, CAST(plane AS INTEGER) AS plane, sign FROM SIG
