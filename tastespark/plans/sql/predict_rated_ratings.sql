-- with: R C N D SC PRATED
SELECT * FROM PRATED
