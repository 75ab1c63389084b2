"""Parsing, profile and distance edge cases on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tastespark.functions.columns import date_code
from tastespark.operators import predict as pr
from tastespark.operators import profiles as pf
from tastespark.operators import similarity as sim
from tastespark.sources import lines as ln
from tastespark.sources.matrix import matrix_to_ratings
from tastespark.sources.recipes import parse_item_tokens, parse_nutrition


def lines_df(spark, file, texts):
    return spark.createDataFrame(
        [(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string"
    )


def test_short_layout_keeps_and_drops(spark):
    texts = [
        "user_id,recipe_id,date,rating,review",
        "1,2,2023-08-20,4.0",
        '1,3,2023-08-20,0,"nice, easy"',
        "1,4,2023-08-20,",
        "x,2,2023-08-20,4",
        "1,2,2023-08-20,-1",
        ",2,2023-08-20,4",
        "1,5,2023-02-30,4",
        "99999999999999999999,5,2023-01-01,4",
        "1,6,2023-01-01,4\r",
        "1,7,2023-01-01, 4",
        "",
    ]
    got = ln.parse_short_lines(lines_df(spark, "interactions_raw-1.csv", texts)).collect()
    assert [(r["recipe_id"], r["rating"], r["rated_on"]) for r in sorted(got, key=lambda r: r["line_no"])] == [
        (2, 4.0, dt.date(2023, 8, 20)), (3, 0.0, dt.date(2023, 8, 20)), (5, 4.0, None)
    ]
    rejected = {r["line_no"]: r["reason"] for r in ln.rejected_lines(lines_df(spark, "interactions_raw-1.csv", texts)).collect()}
    assert rejected == {4: "few_fields", 5: "bad_user", 6: "bad_rating", 7: "bad_user", 9: "bad_user",
                        10: "bad_rating", 11: "bad_rating", 12: "few_fields"}


def test_indexed_layout_takes_field_five(spark):
    texts = ["user_id,recipe_id,date,rating,u,i", "1,900,2023-08-20,4,0,7", "1,900,2023-08-20,4",
             "1,900,2023-08-20,4,0,7\r"]
    df = lines_df(spark, "interactions_train-1.csv", texts)
    got = ln.parse_indexed_lines(df).collect()
    assert [(r["recipe_id"], r["recipe_index"]) for r in got] == [(900, 7)]
    reasons = {r["line_no"]: r["reason"] for r in ln.rejected_lines(df).collect()}
    assert reasons == {3: "bad_index", 4: "bad_index"}


def test_nutrition_parsing(spark):
    df = spark.createDataFrame(
        [(1, "[1, 2, 3, 4, 5, 6, 7]"), (2, "[1, 2, 3, 4, 5, 6]"), (3, "[]"), (4, None),
         (5, "[1, nan, 3, 4, 5, 6, 7]"), (6, " [0.0, 0, 0, 0, 0, 0, 0, 9] "), (1, "[1, 2, 3, 4, 5, 6, 7]")],
        "recipe_id bigint, nutrition string",
    )
    got = {r["recipe_id"]: r["features"] for r in parse_nutrition(df).collect()}
    assert got == {1: [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0], 6: [0.0] * 7}


def test_token_parsing(spark):
    df = spark.createDataFrame([(1, "[1, 22]"), (2, "[22, 3]"), (3, "[]"), (4, None), (5, "[ , 4]")],
                               "recipe_id bigint, ingredient_ids string")
    got = {r["recipe_id"]: r["tokens"] for r in parse_item_tokens(df).collect()}
    assert got == {1: ["1", "22"], 2: ["22", "3"], 3: [], 4: [], 5: ["4"]}
    vocab = {t for v in got.values() for t in v}
    assert vocab == {"1", "22", "3", "4"}


def test_date_code(spark):
    row = spark.createDataFrame([(dt.date(2023, 8, 20),)], "d date").select(date_code(F.col("d"))).first()
    assert row[0] == 2023276.0


def test_feature_profile_rating_once(spark):
    r = spark.createDataFrame([(1, 10, 5.0), (1, 20, 4.0)], "user_id bigint, recipe_id bigint, rating double")
    n = spark.createDataFrame([(10, [51.5, 0.0, 13.0, 0.0, 2.0, 0.0, 4.0]), (20, [20.0, 1.0, 2.0, 0.0, 1.0, 0.0, 1.0])],
                              "recipe_id bigint, features array<double>")
    prof = pf.nutrition_profile(r, n).withColumnRenamed("value", "v")
    entries = prof.select(F.col("dim").alias("user_id"), "recipe_id", F.col("v").alias("rating"))
    s = sim.item_cosine(entries, centred=False).first()
    assert round(s["sim"], 6) == 0.982653


def test_sparse_cosine_distance(spark):
    a = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (2, 1, 1.0)], "user_id bigint, recipe_id bigint, rating double")
    b = spark.createDataFrame([(1, 2, 3.0), (2, 5, 0.0)], "user_id bigint, recipe_id bigint, rating double")
    got = {r["user_id"]: round(r["distance"], 6) for r in sim.sparse_cosine_distance(a, b).collect()}
    assert got == {1: 0.105573, 2: 1.0}


def test_top_k_weighted_mean(spark):
    sims = spark.createDataFrame([(1, 9, 0.5), (2, 9, 0.25), (3, 9, 0.1)], "item_a bigint, item_b bigint, sim double")
    one = spark.createDataFrame([(7, 1, 4.0)], "user_id bigint, recipe_id bigint, rating double")
    three = spark.createDataFrame([(7, 1, 4.0), (7, 2, 2.0), (7, 3, 5.0)], "user_id bigint, recipe_id bigint, rating double")
    assert pr.predict_top_k(sims, one, k=3).first()["prediction"] == pytest.approx(4.0)
    assert round(pr.predict_top_k(sims, three, k=3).first()["prediction"], 6) == 3.529412


def test_matrix_to_ratings(spark):
    m = spark.createDataFrame([(1, [4.0, None, 3.0]), (2, [None, 1.0])], "user_id bigint, ratings array<double>")
    got = sorted(tuple(r) for r in matrix_to_ratings(m).collect())
    assert got == [(1, 1, 4.0), (1, 3, 3.0), (2, 2, 1.0)]
