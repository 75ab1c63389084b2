-- with: R
SELECT user_id, count(*) AS n, avg(rating) AS mean, min(rating) AS min_rating, max(rating) AS max_rating
FROM R GROUP BY user_id
