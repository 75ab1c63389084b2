"""The best recipes of a block for one user."""

from __future__ import annotations

import numpy as np
import pytest

from tastespark.operators import cold_start


@pytest.mark.parametrize("n", [1, 5, 400])
def test_only_possible_places_are_sorted(monkeypatch, n):
    # Made-up predictions with many ties.
    random = np.random.default_rng(3)
    recipes = random.permutation(300)
    prediction, similarity = random.integers(1, 4, 300).astype(float), random.integers(0, 50, 300) / 10
    whole = np.lexsort((recipes, -similarity, -prediction))
    want = whole[similarity[whole] > 0][:n]
    sorted_rows = []
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_rows.append(len(keys[0])) or lexsort(keys))
    assert cold_start._first_places(recipes, prediction, similarity, n).tolist() == want.tolist()
    assert n > 300 or sorted_rows[0] < 60
