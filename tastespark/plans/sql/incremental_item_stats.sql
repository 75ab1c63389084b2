-- with: R
SELECT recipe_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean FROM R GROUP BY recipe_id
