-- with: R C N D SR SIG CAND
SELECT s.* FROM SR s JOIN CAND c USING (item_a, item_b)
