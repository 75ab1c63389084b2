-- with: R SIG
SELECT recipe_id, 0 AS band, list(sign ORDER BY plane) AS bucket FROM SIG GROUP BY 1
