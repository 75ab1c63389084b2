-- Trimmed, non-empty ingredient tokens per recipe.
SELECT recipe_id, recipe_index,
       list_filter(list_transform(string_split(regexp_replace(regexp_replace(trim(coalesce(ingredient_ids, '')),
                   '^\[', ''), '\]$', ''), ','), lambda x: trim(x)), lambda x: x <> '') AS tokens
FROM recipe_tokens
