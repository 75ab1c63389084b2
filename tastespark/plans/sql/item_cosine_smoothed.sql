-- with: R C N D SS
SELECT * FROM SS
