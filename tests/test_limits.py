"""Settings beyond the usual sizes, restarts and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tastespark.operators import predict as pr
from tastespark.operators import similarity as sim
from tastespark.sources.matrix import matrix_to_ratings
from tests.compare import diff


def rows(df):
    return [tuple(r) for r in df.collect()]


# Made-up ratings: recipe 1 is rated by everyone.
RATINGS = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 13) for i in range(1, 9) if i == 1 or (u + i) % 3 == 0]


def small(spark):
    return spark.createDataFrame(RATINGS, "user_id bigint, recipe_id bigint, rating double")


def test_hot_recipe_split_and_whole(spark):
    r = small(spark)
    sims = sim.item_cosine(r, centred=True, eps=1e-6)
    split = pr.predict_unrated(sims, r, hot_rows=2)
    assert not diff(rows(split), rows(pr.predict_unrated(sims, r, hot_rows=10**6)))


def test_all_predictions_and_given_neighbours(spark):
    r = small(spark)
    sims = sim.item_cosine(r, centred=False)
    predictions = pr.predict_unrated(sims, r)
    assert pr.recommend_top_n(predictions, None).count() == predictions.count()
    given = spark.createDataFrame([(2,)], "recipe_id bigint")
    found = sim.top_neighbours(sim.symmetrize(sims), None, of=given)
    assert {x["recipe_id"] for x in found.collect()} == {2}
    assert found.count() == sims.filter("item_a = 2 or item_b = 2").count()


def test_matrix_blocks(spark):
    m = spark.createDataFrame([(1, 0, [5.0, None]), (1, 2, [None, 3.0])], "user_id bigint, before bigint, ratings array<double>")
    assert sorted(rows(matrix_to_ratings(m, offset_col="before"))) == [(1, 1, 5.0), (1, 4, 3.0)]


def interactions(spark, data):
    # Made-up reviews.
    df = spark.createDataFrame([(u, i, "2010-05-01", r, None) for u, i, r in data], "user_id bigint, recipe_id bigint, rated_on string, rating int, review string")
    return df.withColumn("logged_at", F.current_timestamp())
