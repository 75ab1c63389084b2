-- with: LINES CHECKED VALID IR NUT
V AS (SELECT i.user_id, i.recipe_id, i.rating, list_concat([i.rating], n.features) AS v
      FROM IR i JOIN NUT n USING (recipe_id))
-- then: PROFILE_EVAL
PE AS (SELECT * FROM PROFILE_EVAL)
-- then: PROFILE_SUMMARY
SELECT * FROM PROFILE_SUMMARY
