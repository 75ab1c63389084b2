-- with: R C N D SS
SELECT item_a, item_b, (sim + 1) / 2 AS sim01 FROM SS
