-- Raw-rating signatures for 20 planes, seed 42.
SELECT r.recipe_id, p AS plane,
       CAST(sign(round(sum(CASE WHEN substr(md5('42:' || p || ':' || r.user_id), 1, 1) < '8'
                                THEN 1.0 ELSE -1.0 END * r.rating), 9)) AS INTEGER) AS sign
FROM R r, range(20) t(p) GROUP BY 1, 2
