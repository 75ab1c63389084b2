"""The fitted biases against a dense solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from tastespark.operators.baseline import fit_biases


def dense(rows, penalty):
    """Mean and biases from the normal equations, as numpy solves them."""
    users = {u: k for k, u in enumerate(sorted({r[0] for r in rows}))}
    recipes = {i: k + len(users) for k, i in enumerate(sorted({r[1] for r in rows}))}
    size = len(users) + len(recipes)
    mean = np.mean([r[2] for r in rows])
    matrix, right = np.eye(size) * penalty, np.zeros(size)
    for u, i, rating in rows:
        a, b = users[u], recipes[i]
        matrix[[a, b, a, b], [a, b, b, a]] += 1
        right[[a, b]] += rating - mean
    found = np.linalg.solve(matrix, right)
    return mean, {u: found[k] for u, k in users.items()}, {i: found[k] for i, k in recipes.items()}


def test_a_smaller_tolerance_takes_more_steps(spark):
    # Made-up ratings; one recipe has most of them.
    rows = [(u, i, float((u * i) % 6)) for u in range(40) for i in range(12) if i == 0 or (u + i) % 5 == 0]
    table = spark.createDataFrame(rows, "user_id long, recipe_id long, rating double")
    mean, users, recipes = dense(rows, 0.5)
    rough, exact = fit_biases(table, 0.5, tolerance=0.1), fit_biases(table, 0.5, tolerance=1e-9)
    assert rough.steps < exact.steps
    assert exact.mean == pytest.approx(mean)
    for fitted, limit in ((rough, 0.1), (exact, 1e-8)):
        assert all(abs(r["bias"] - users[r["user_id"]]) <= limit for r in fitted.users.collect())
        assert all(abs(r["bias"] - recipes[r["recipe_id"]]) <= limit for r in fitted.recipes.collect())


def test_without_ratings(spark):
    none = spark.createDataFrame([], "user_id long, recipe_id long, rating double")
    pair = spark.createDataFrame([(1, 2)], "user_id long, recipe_id long")
    assert [tuple(r) for r in fit_biases(none).predict(pair).collect()] == [(1, 2, None)]
    with pytest.raises(ValueError):
        fit_biases(none, penalty=0)
