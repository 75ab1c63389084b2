"""Pairs of recipes worked out in blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastespark.operators import pair_blocks as pb
from tastespark.operators import predict as pr
from tastespark.operators import similarity as sim
from tastespark.plans import lsh_jobs


@pytest.fixture(scope="module")
def ratings(spark):
    # Made-up ratings.
    data = [(u, i, float((u * i) % 6)) for u in range(1, 30) for i in range(1, 25) if (u * 7 + i * 3) % 4 == 0]
    return spark.createDataFrame(data, "user_id bigint, recipe_id bigint, rating double")


def shuffled_pairs(df) -> bool:
    return "Aggregate [item_a" in df._jdf.queryExecution().optimizedPlan().toString()


def vectors(ratings):
    m = np.zeros((25, 30))
    for u, i, r in ratings.collect():
        m[i, u] = r
    return m


@pytest.mark.parametrize("blocks", [1, 4])
def test_pair_sums_equal_a_product_of_matrices(ratings, monkeypatch, blocks):
    monkeypatch.setattr(pb, "count_blocks", lambda _: blocks)
    found = sim.item_pair_dots(ratings, centred=False)
    assert not shuffled_pairs(found)
    rows, m = found.collect(), vectors(ratings)
    rated = {(r.user_id, r.recipe_id) for r in ratings.collect()}
    common = {
        (a, b): n for a in range(1, 25) for b in range(a + 1, 25)
        if (n := sum((u, a) in rated and (u, b) in rated for u in range(1, 30)))
    }
    assert {(r.item_a, r.item_b): r.n_common for r in rows} == common and len(rows) == len(common)
    assert all(r.dot == m[r.item_a] @ m[r.item_b] for r in rows)


@pytest.mark.parametrize("blocks", [1, 4])
def test_rated_predictions_shuffle_no_pairs(ratings, monkeypatch, blocks):
    monkeypatch.setattr(pb, "count_blocks", lambda _: blocks)
    sims = sim.item_cosine(ratings).localCheckpoint()
    found = pr.predict_rated(sims, ratings)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    same = pr.predict_rated(sims, ratings, targets=ratings.select("user_id", "recipe_id"))
    one, two = ({(r.user_id, r.recipe_id): r.prediction for r in df.collect()} for df in (found, same))
    assert one and one == pytest.approx(two)


@pytest.mark.parametrize("blocks", [1, 4])
def test_cosines_are_used_where_raters_meet(ratings, monkeypatch, blocks):
    monkeypatch.setattr(pb, "count_blocks", lambda _: blocks)
    found = pr.predict_rated(sim.item_cosine(ratings, for_raters=True), ratings)
    # One pass over blocks of recipes, where similarities and predictions used to take one each.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("FlatMapGroupsInArrow") == 1
    looked_up = pr.predict_rated(sim.item_cosine(ratings), ratings)
    one, two = ({(r.user_id, r.recipe_id): r.prediction for r in df.collect()} for df in (found, looked_up))
    assert one and one == pytest.approx(two)


def test_sketches_shuffle_only_ratings(ratings):
    entries = ratings.withColumn("value", F.col("rating"))
    sketches = lsh_jobs.sign_sketches(entries, 2, 42)
    assert "plane" not in sketches._jdf.queryExecution().optimizedPlan().toString()
    own = {r.recipe_id: r.own for r in sketches.collect()}
    assert set(own) == set(range(1, 25)) and all(len(x) == 3 for x in own.values())
