-- Lines with the first failing check (null when valid or a header).
SELECT *, CASE WHEN is_header THEN NULL
  WHEN len(f) <= 3 THEN 'few_fields'
  WHEN NOT (regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_user'
  WHEN NOT (regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_recipe'
  WHEN NOT regexp_full_match(f[4], '[0-9]+([.][0-9]+)?') THEN 'bad_rating'
  WHEN indexed AND NOT coalesce(regexp_full_match(f[6], '[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL, false) THEN 'bad_index'
  END AS reason
FROM LINES
