-- with: LINES CHECKED VALID LR
R AS (SELECT user_id, recipe_id, rating FROM LR)
-- then: C N D SS PUNRATED
SELECT user_id, CAST(rank AS INTEGER) AS rank, recipe_id, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 6) DESC, recipe_id) AS rank
  FROM PUNRATED) WHERE rank <= 5
