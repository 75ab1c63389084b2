-- with: R C
SELECT recipe_id, user_id, c AS centred FROM C
