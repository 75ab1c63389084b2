-- Current ratings: valid rows, the latest arrival per (user, recipe) wins.
SELECT user_id, recipe_id, CAST(rating AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match(rated_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(rated_on, '%Y-%m-%d') AS DATE) END AS rated_on,
       logged_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, recipe_id
          ORDER BY logged_at DESC, rating DESC, rated_on DESC NULLS LAST) AS rn
  FROM interactions
  WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL AND rating >= 0
) WHERE rn = 1
