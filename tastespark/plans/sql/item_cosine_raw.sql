-- with: R C N D SR
SELECT * FROM SR
