-- with: R
SELECT user_id, recipe_id, 'rating' AS dim, rating AS value FROM R WHERE rated_on IS NOT NULL
UNION ALL
SELECT user_id, recipe_id, 'date', CAST(day(rated_on) + 32 * month(rated_on) + 1000 * year(rated_on) AS DOUBLE)
FROM R WHERE rated_on IS NOT NULL
