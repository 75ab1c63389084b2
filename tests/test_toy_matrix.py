"""Operators on a 4-user, 9-recipe toy matrix with hand-checked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tastespark.operators import predict as pr
from tastespark.operators import ratings as rt
from tastespark.operators import similarity as sim

# Rows are users 1..4, columns recipes 1..9; None is an unrated cell.
TOY = {
    1: [4, 5, 3, None, 5, 1, 1, 3, 2],
    2: [None, 3, 2, 3, 1, 2, 1, None],
    3: [2, None, 1, 3, None, 4, 5, 3],
    4: [5, 4, 1, None, 2, None, 3, None],
}


@pytest.fixture(scope="module")
def toy(spark):
    rows = [
        (u, i + 1, float(v), dt.date(2023, 8, 20))
        for u, vals in TOY.items()
        for i, v in enumerate(vals)
        if v is not None
    ]
    return spark.createDataFrame(rows, "user_id bigint, recipe_id bigint, rating double, rated_on date")


def as_map(df, cols=("item_a", "item_b"), value="sim"):
    return {tuple(r[c] for c in cols): r[value] for r in df.collect()}


def test_item_means(toy):
    means = {r["recipe_id"]: r["mean"] for r in rt.item_stats(toy).collect()}
    want = [3.666667, 4, 1.75, 3, 2.666667, 2.333333, 2.5, 3, 2]
    assert [round(means[i], 6) for i in range(1, 10)] == pytest.approx(want)


def test_centred_sums_to_zero_per_recipe(toy):
    sums = rt.centred_ratings(toy).groupBy("recipe_id").agg(F.sum("centred").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in sums)


def test_pair_dots_cover_co_rated_pairs_only(toy):
    pairs = as_map(sim.item_pair_dots(toy), value="n_common")
    assert len(pairs) == 35
    assert (4, 9) not in pairs


def test_raw_cosine(toy):
    s = as_map(sim.item_cosine(toy, centred=False))
    assert round(s[(1, 2)], 6) == 0.843274
    assert round(s[(1, 3)], 6) == 0.731310
    assert round(s[(1, 9)], 6) == 0.596285
    assert all(-1 - 1e-9 <= v <= 1 + 1e-9 for v in s.values())


def test_centred_cosine_and_zero_norms(toy):
    s = as_map(sim.item_cosine(toy, centred=True))
    assert round(s[(1, 2)], 6) == 0.109109
    assert round(s[(1, 6)], 6) == -0.690476
    assert round(s[(1, 7)], 6) == -0.558291
    assert round(s[(2, 5)], 6) == 0.960769
    assert all(v == 0 for (a, b), v in s.items() if a in (4, 8, 9) or b in (4, 8, 9))


def test_smoothed_cosine_differs_in_sixth_decimal(toy):
    s = as_map(sim.item_cosine(toy, centred=True, eps=1e-6))
    assert round(s[(1, 7)], 6) == -0.558290


def test_anchored_equals_filtered_full(toy, spark):
    anchors = spark.createDataFrame([(4,), (7,)], "recipe_id bigint")
    full = as_map(sim.item_cosine(toy, centred=True))
    part = as_map(sim.item_cosine(toy, centred=True, anchors=anchors))
    assert part == {k: v for k, v in full.items() if 4 in k or 7 in k}


def test_salting_changes_nothing(toy):
    plain = as_map(sim.item_cosine(toy, centred=True))
    salted = as_map(sim.item_cosine(toy, centred=True, hot_rows=2))
    assert salted.keys() == plain.keys()
    assert all(abs(salted[k] - plain[k]) < 1e-12 for k in plain)
    sims = sim.item_cosine(toy, centred=True, eps=1e-6)
    a = as_map(pr.predict_unrated(sims, toy, hot_rows=2), ("user_id", "recipe_id"), "prediction")
    b = as_map(pr.predict_unrated(sims, toy), ("user_id", "recipe_id"), "prediction")
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_predict_unrated_on_smoothed_centred(toy):
    sims = sim.item_cosine(toy, centred=True, eps=1e-6)
    got = as_map(pr.predict_unrated(sims, toy), ("user_id", "recipe_id"), "prediction")
    assert {k: round(v, 6) for k, v in got.items()} == {
        (2, 1): 2.369603, (3, 2): 1.203748, (3, 5): 1.0, (4, 6): 3.0
    }


def _user4(df):
    return [round(v, 6) for _, v in sorted(as_map(df, ("user_id", "recipe_id"), "prediction").items())]


def test_predictors_on_raw_cosine(toy, spark):
    sims = sim.item_cosine(toy, centred=False)
    hist = rt.user_history(toy, spark.createDataFrame([(4,)], "user_id bigint"))
    assert _user4(pr.predict_unrated(sims, hist)) == [2.734578, 2.838434, 2.893891, 2.821890]
    assert _user4(pr.predict_top_k(sims, hist, k=2)) == [2.127017, 2.148819, 1.983867, 1.540971]
    big_k = _user4(pr.predict_top_k(sims, hist, k=100))
    assert big_k == _user4(pr.predict_unrated(sims, hist))
    top = sim.top_neighbours(sim.symmetrize(sims), 2)
    grid = rt.unrated_items(toy, [4])
    assert _user4(pr.predict_zero_fill(top, hist, grid)) == [1.299091, 1.423977, 0.486277, 1.540971]


def test_all_pairs_for_a_recipe_set(toy, spark):
    items = spark.createDataFrame([(1,), (4,), (9,), (99,)], "recipe_id bigint")
    got = as_map(sim.all_pairs_cosine(toy, items))
    full = as_map(sim.item_cosine(toy, centred=True))
    assert set(got) == {(1, 4), (1, 9), (4, 9)}
    assert got[(4, 9)] == 0.0 and got[(1, 4)] == full[(1, 4)]
