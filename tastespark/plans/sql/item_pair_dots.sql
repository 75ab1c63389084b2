-- with: R C D
SELECT item_a, item_b, dot, n_common FROM D
