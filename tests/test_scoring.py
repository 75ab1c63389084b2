"""Predictions worked out in blocks: what they shuffle, and what a block may leave out."""

from __future__ import annotations

import pytest

from tastespark.operators import predict as pr
from tests.compare import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up ratings and similarities; recipe 1 is rated by everyone.
    ratings = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 9) for i in range(1, 10) if i == 1 or (u + i) % 4 == 0]
    sims = [(a, b, ((a * b) % 7 - 2) / 7) for a in range(1, 12) for b in range(a + 1, 12) if (a + b) % 3]
    return (
        spark.createDataFrame(sims, "item_a bigint, item_b bigint, sim double"),
        spark.createDataFrame(ratings, "user_id bigint, recipe_id bigint, rating double"),
    )


def joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


def test_all_neighbours_without_joined_terms(tables):
    assert joins(pr.predict_unrated(*tables)) == 0


def test_nearest_neighbours_without_joined_terms(tables):
    assert joins(pr.predict_top_k(*tables)) == 0


def test_neighbours_of_any_sign_without_joined_terms(tables):
    assert joins(pr.predict_top_k(*tables, positive_only=False)) == 0


@pytest.mark.parametrize("n", [1, 3])
def test_best_of_blocks_are_the_best_of_all(tables, n):
    every = pr.recommend_top_n(pr.predict_unrated(*tables), n)
    assert not diff(rows(pr.recommend_top_n(pr.predict_unrated(*tables, n=n, hot_rows=9), n)), rows(every))
