-- with: R
T AS (SELECT user_id, recipe_id, rating, year(rated_on) AS y FROM R WHERE rated_on IS NOT NULL),
Y AS (SELECT DISTINCT y AS yy FROM T),
M AS (SELECT yy, recipe_id, avg(rating) AS mean FROM T JOIN Y ON y < yy GROUP BY 1, 2),
CY AS (SELECT yy, user_id, recipe_id, rating, rating - mean AS c FROM T JOIN M USING (recipe_id) WHERE y < yy),
NY AS (SELECT yy, recipe_id, sqrt(sum(c * c)) AS norm FROM CY GROUP BY 1, 2),
DY AS (SELECT a.yy, a.recipe_id AS t, b.recipe_id AS j, sum(a.c * b.c) AS dot
       FROM CY a JOIN CY b ON a.yy = b.yy AND a.user_id = b.user_id AND a.recipe_id <> b.recipe_id GROUP BY 1, 2, 3),
SY AS (SELECT d.yy, t, j, CASE WHEN a.norm * b.norm = 0 THEN 0 ELSE dot / (a.norm * b.norm) END AS sim
       FROM DY d JOIN NY a ON a.yy = d.yy AND a.recipe_id = t JOIN NY b ON b.yy = d.yy AND b.recipe_id = j),
PY AS (SELECT x.user_id, x.recipe_id, x.y, x.rating, sum(s.sim * h.rating) / sum(s.sim) AS prediction
       FROM T x JOIN T h ON h.user_id = x.user_id AND h.y < x.y
       JOIN SY s ON s.yy = x.y AND s.t = x.recipe_id AND s.j = h.recipe_id
       WHERE s.sim > 1e-9 GROUP BY 1, 2, 3, 4),
E AS (SELECT y, count(*) AS n_predicted, sqrt(avg((prediction - rating) ** 2)) AS rmse, avg(abs(prediction - rating)) AS mae FROM PY GROUP BY 1)
SELECT CAST(t.y AS INTEGER) AS year, CAST(coalesce(sum(count(*)) OVER (ORDER BY t.y ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS n_train,
       count(*) AS n_test, coalesce(any_value(e.n_predicted), 0) AS n_predicted, any_value(e.rmse) AS rmse, any_value(e.mae) AS mae
FROM T t LEFT JOIN E e USING (y) GROUP BY t.y
