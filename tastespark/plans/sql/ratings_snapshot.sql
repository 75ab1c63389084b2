-- with: R
SELECT * FROM R
