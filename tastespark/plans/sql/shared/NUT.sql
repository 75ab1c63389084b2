-- Seven nutrition numbers per recipe with a readable list.
SELECT DISTINCT recipe_id, list_transform(e[1:7], lambda x: CAST(x AS DOUBLE)) AS features FROM (
  SELECT recipe_id, trim(nutrition) AS t,
         list_transform(string_split(substr(trim(nutrition), 2, length(trim(nutrition)) - 2), ','), lambda x: trim(x)) AS e
  FROM recipes WHERE nutrition IS NOT NULL)
WHERE starts_with(t, '[') AND ends_with(t, ']') AND len(e) >= 7
  AND list_bool_and(list_transform(e[1:7], lambda x: regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))
  AND list_bool_and(list_transform(e[1:7], lambda x: isfinite(CAST(x AS DOUBLE))))
