-- with: R C N D SC TOPU
A AS (SELECT DISTINCT recipe_id FROM R WHERE user_id IN (SELECT user_id FROM TOPU))
SELECT * FROM SC WHERE item_a IN (SELECT recipe_id FROM A) OR item_b IN (SELECT recipe_id FROM A)
