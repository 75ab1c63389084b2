-- with: LINES CHECKED VALID IR
V AS (SELECT user_id, recipe_id, rating,
             [rating, CAST(day(rated_on) + 32 * month(rated_on) + 1000 * year(rated_on) AS DOUBLE)] AS v
      FROM IR WHERE rated_on IS NOT NULL)
-- then: PROFILE_EVAL
PE AS (SELECT * FROM PROFILE_EVAL)
-- then: PROFILE_SUMMARY
SELECT * FROM PROFILE_SUMMARY
