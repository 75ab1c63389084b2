-- Band keys per (planes, bands) setting: K = 5..30 by 5, B in 1, 2, 4.
SELECT st.P, st.B, g.recipe_id, (q // (st.P // st.B)) AS band,
       list(g.s[q + 1] ORDER BY q) AS bucket
FROM (SELECT P, B FROM range(5, 31, 5) t1(P), (VALUES (1), (2), (4)) t2(B) WHERE B <= P) st,
     SIG30 g, range(30) t(q)
WHERE q < st.P
GROUP BY 1, 2, 3, 4
