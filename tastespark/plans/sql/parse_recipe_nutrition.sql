-- with: NUT
SELECT * FROM NUT
