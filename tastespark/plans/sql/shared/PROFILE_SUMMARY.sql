-- One row per user of IR: profile counts, predictions and errors from PE.
SELECT u.user_id, coalesce(c.n_rated, 0) AS n_rated, coalesce(c.n_predicted, 0) AS n_predicted, c.rmse, c.mae
FROM (SELECT DISTINCT user_id FROM IR) u LEFT JOIN (
  SELECT user_id, count(*) AS n_rated, count(prediction) AS n_predicted,
         sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse, avg(abs(prediction - rating)) AS mae
  FROM PE GROUP BY 1) c USING (user_id)
