"""What the rows of recipe pairs carry through a shuffle."""

from __future__ import annotations

import pytest
from tastespark.operators import predict as pr
from tastespark.operators import similarity as sim


@pytest.fixture(scope="module")
def ratings(spark):
    # Made-up ratings.
    data = [(u, i, float((u * i) % 5 + 1)) for u in range(1, 7) for i in range(1, 7) if (u + i) % 3]
    return spark.createDataFrame(data, "user_id bigint, recipe_id bigint, rating double")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cosine_carries_no_norms(ratings):
    assert "max(norm" not in plan(sim.item_cosine(ratings))


def test_rated_pairs_are_looked_up_once(spark, ratings):
    sims = spark.createDataFrame([(1, 2, 0.5)], "item_a bigint, item_b bigint, sim double")
    found = plan(pr.predict_rated(sims, ratings))
    assert "least(" not in found and "inline(" in found
