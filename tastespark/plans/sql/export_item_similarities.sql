-- with: LINES CHECKED VALID LR
R AS (SELECT user_id, recipe_id, rating FROM LR)
-- then: C N D SS
SELECT * FROM SS
