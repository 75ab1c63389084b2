-- with: LINES CHECKED VALID
SELECT file, line_no, user_id, recipe_id, rated_on, rating FROM VALID WHERE starts_with(file, 'interactions_raw-')
