"""Predictions from a blend of rating similarity and content similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.similarity import MIN_SIM
from tastespark.operators.skew import DEFAULT_HOT_ROWS_PAIRS, salted_join


def unit_vectors(features: DataFrame, size: int) -> DataFrame:
    """``recipe_id, unit``: feature vectors of length 1; vectors of zeros drop out."""
    f = F.col("features")
    norm = F.sqrt(sum((f[i] * f[i] for i in range(1, size)), f[0] * f[0]))
    scaled = features.select(ITEM, f, norm.alias("_norm")).filter("_norm > 0")
    return scaled.select(ITEM, F.array(*[f[i] / F.col("_norm") for i in range(size)]).alias("unit"))


def _content(a: str, b: str, size: int) -> Column:
    """Cosine of two unit vectors; 0 if one is missing."""
    return F.coalesce(sum((F.col(a)[i] * F.col(b)[i] for i in range(1, size)), F.col(a)[0] * F.col(b)[0]), F.lit(0.0))


def blended_predictions(
    sims: DataFrame, history: DataFrame, targets: DataFrame, features: DataFrame, weights: Sequence[float],
    size: int = 7, min_sim: float = MIN_SIM, hot_rows: int = DEFAULT_HOT_ROWS_PAIRS,
) -> DataFrame:
    """``targets (user_id, recipe_id, rating)`` with ``weight`` and ``prediction``, one row for each weight.

    The similarity of two recipes is ``(1 - weight)`` times that of their
    ratings plus ``weight`` times the cosine of their features.  Each target is
    paired with the user's own ratings once; the sums for all weights are
    columns of one aggregation.  ``prediction`` is null without a neighbour.
    """
    units = unit_vectors(features, size)
    left = targets.select(USER, F.col(ITEM).alias("_t"), F.col("rating").alias("_truth")).join(
        units.select(F.col(ITEM).alias("_t"), F.col("unit").alias("_ut")), "_t", "left"
    )
    right = history.select(USER, F.col(ITEM).alias("_j"), F.col("rating").alias("_r")).join(
        units.select(F.col(ITEM).alias("_j"), F.col("unit").alias("_uj")), "_j", "left"
    )
    pairs = salted_join(left, right, [USER], spread_cols=["_t"], hot_rows=hot_rows).filter(F.col("_t") != F.col("_j"))
    keyed = pairs.select(
        USER, "_t", "_truth", "_r", _content("_ut", "_uj", size).alias("_f"),
        F.least("_t", "_j").alias("item_a"), F.greatest("_t", "_j").alias("item_b"),
    )
    rated = F.coalesce("sim", F.lit(0.0))
    both = keyed.join(sims.select("item_a", "item_b", "sim"), ["item_a", "item_b"], "left")
    sums = []
    for k, w in enumerate(weights):
        blend = (1.0 - w) * rated + w * F.col("_f")
        near = F.when(blend > min_sim, blend)
        sums += [F.sum(near * F.col("_r")).alias(f"_num{k}"), F.sum(near).alias(f"_den{k}")]
    each = [
        F.struct(F.lit(float(w)).alias("weight"), (F.col(f"_num{k}") / F.col(f"_den{k}")).alias("prediction")) for k, w in enumerate(weights)
    ]
    found = both.groupBy(USER, "_t", "_truth").agg(*sums)
    return found.select(USER, F.col("_t").alias(ITEM), F.col("_truth").alias("rating"), F.inline(F.array(*each)))
