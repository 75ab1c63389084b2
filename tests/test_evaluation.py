"""Evaluation and content operators on small made-up rows, against plain loops."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from tastespark.operators.cold_start import recommend_by_content
from tests.compare import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("recipes, ratings", [(2048, 1024), (7, 5), (1, 1)])
def test_content_recommendations_in_any_blocks(spark, recipes, ratings):
    rng = random.Random(5)
    features = {i: [float(rng.choice([0, 0, 1, 2, 5])) for _ in range(3)] for i in range(30)}
    features[30], features[31] = features[4], [0.0, 0.0, 0.0]
    rated = {(u, i): rng.randint(0, 5) for u in range(9) for i in rng.sample(range(36), 6)} | {(9, 40): 5, (10, 31): 5}
    want = []
    for user in range(11):
        mine = {i: r for (u, i), r in rated.items() if u == user}
        found = []
        for t, v in features.items():
            near = []
            for i, r in mine.items():
                length = np.linalg.norm(v) * np.linalg.norm(features.get(i, 0))
                if length and np.dot(v, features[i]) / length > 1e-9:
                    near.append((np.dot(v, features[i]) / length, r))
            if near and t not in mine:
                total = sum(s for s, _ in near)
                found.append((-round(sum(s * r for s, r in near) / total, 6), -round(total, 9), t))
        want += [(user, k + 1, t, -p, -s) for k, (p, s, t) in enumerate(sorted(found)[:4])]
    table = spark.createDataFrame([(u, i, r) for (u, i), r in rated.items()], "user_id long, recipe_id long, rating int")
    content = spark.createDataFrame(list(features.items()), "recipe_id long, features array<double>")
    assert not diff(rows(recommend_by_content(table, content, 4, 3, recipes, ratings)), want)
