-- with: R C N
SELECT recipe_id, norm_raw, norm_c AS norm_centred FROM N
