-- with: LINES CHECKED VALID
SELECT file, line_no, user_id, recipe_id, recipe_index, rated_on, rating FROM VALID
WHERE starts_with(file, 'interactions_train-')
