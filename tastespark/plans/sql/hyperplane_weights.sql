-- with: R
SELECT CAST(p AS INTEGER) AS plane, u.user_id,
       CAST(CASE WHEN substr(md5('42:' || p || ':' || u.user_id), 1, 1) < '8' THEN 1.0 ELSE -1.0 END AS DOUBLE) AS weight
FROM (SELECT DISTINCT user_id FROM R) u, range(20) t(p)
