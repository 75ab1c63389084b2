-- with: R C N D SC PRATED
E AS (SELECT p.user_id, p.prediction - r.rating AS e FROM PRATED p JOIN R r USING (user_id, recipe_id))
SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae FROM E
