-- with: LINES CHECKED VALID
SELECT file, line_no, user_id, recipe_index, rating - 1 AS rating FROM VALID
WHERE starts_with(file, 'interactions_train-')
