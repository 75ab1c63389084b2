-- with: R
SELECT u.user_id, (SELECT count(DISTINCT user_id) FROM R) AS n_users, count(*) AS n_rated,
       (SELECT count(DISTINCT recipe_id) FROM R) - count(*) AS n_unrated
FROM R u GROUP BY u.user_id
