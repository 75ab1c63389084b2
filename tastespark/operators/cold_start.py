"""Recommendations from content alone, for users whom no rating links to others.

Every recipe is a candidate for every user, so the scores are a product of two
matrices: all recipes, and the recipes that the users rated.  Both are cut into
blocks of bounded size.  A task multiplies two blocks and gives back each user's
best recipes of the block only; the users-by-recipes table exists nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastespark.operators.hybrid import unit_vectors
from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.similarity import MIN_SIM

#: Rows of a block, on average.
RECIPES, RATINGS = 2048, 1024


def _blocks(rows: DataFrame, key: str, size: int, prefix: str) -> DataFrame:
    """Rows packed into arrays, one per column; rows with equal ``key`` stay together."""
    n = max(1, -(-rows.count() // size))
    packed = rows.groupBy(F.pmod(F.xxhash64(key), F.lit(n)).alias("_block")).agg(F.collect_list(F.struct(*rows.columns)).alias("r"))
    return packed.select(*[
        (F.flatten(F.col(f"r.{c}")) if c == "unit" else F.col(f"r.{c}")).alias(prefix + c) for c in rows.columns
    ])


def best_of_block(recipes: np.ndarray, units: np.ndarray, users: np.ndarray, rated: np.ndarray, ratings: np.ndarray,
                  rated_units: np.ndarray, n: int, min_sim: float = MIN_SIM) -> pd.DataFrame:
    """Each user's ``n`` best of some recipes, from the users' ratings and unit vectors."""
    order = np.argsort(users, kind="stable")
    users, rated, ratings, rated_units = users[order], rated[order], ratings[order], rated_units[order]
    who, starts = np.unique(users, return_index=True)
    sims = units @ rated_units.T
    sims[sims <= min_sim] = 0.0
    similarity = np.add.reduceat(sims, starts, axis=1)
    sims *= ratings
    with np.errstate(invalid="ignore"):
        prediction = np.add.reduceat(sims, starts, axis=1) / similarity
    for user, recipe in zip(np.searchsorted(who, users), rated):
        similarity[recipes == recipe, user] = 0.0
    # Contiguous rows: one user's recipes are read at a time.
    prediction, similarity = np.ascontiguousarray(prediction.T), np.ascontiguousarray(similarity.T)
    found = [_first_places(recipes, p, s, n) for p, s in zip(prediction, similarity)]
    row, column = np.repeat(np.arange(len(who)), [len(best) for best in found]), np.concatenate(found)
    return pd.DataFrame({
        USER: who[row], ITEM: recipes[column], "prediction": prediction[row, column], "similarity": similarity[row, column]
    })


def _first_places(recipes: np.ndarray, prediction: np.ndarray, similarity: np.ndarray, n: int) -> np.ndarray:
    """Places of one user's ``n`` best recipes; only those that can be among them are sorted."""
    open_ = np.flatnonzero(similarity > 0)
    p = np.round(prediction[open_], 6)
    if len(open_) > n:
        least = np.partition(p, len(p) - n)[len(p) - n]
        level = np.flatnonzero(p == least)
        if len(level) > n:
            s = np.round(similarity[open_[level]], 9)
            level = level[s >= np.partition(s, len(s) - n)[len(s) - n]]
        kept = np.concatenate((np.flatnonzero(p > least), level))
        open_, p = open_[kept], p[kept]
    return open_[np.lexsort((recipes[open_], -np.round(similarity[open_], 9), -p))[:n]]


def recommend_by_content(rated: DataFrame, features: DataFrame, n: int = 5, size: int = 7,
                         recipes: int = RECIPES, ratings: int = RATINGS) -> DataFrame:
    """``user_id, rank, recipe_id, prediction, similarity``: each user's ``n`` best unrated recipes.

    ``rated`` holds the users' ``(user_id, recipe_id, rating)`` and ``features``
    a vector of ``size`` numbers per recipe.  ``prediction`` is the mean of the
    user's ratings weighted by the cosine with each rated recipe, and
    ``similarity`` the sum of these cosines.  Greater predictions come first
    (rounded to 6 decimals), then greater similarity (9 decimals), then the
    smaller id.  Users without a rated recipe that has features get no row.
    ``recipes`` and ``ratings`` set the size of a block, not the result.
    """
    units = unit_vectors(features, size)
    zeros = F.array(*[F.lit(0.0)] * size)
    known = rated.join(units, ITEM, "left").select(USER, ITEM, F.col("rating").cast("double").alias("rating"), F.coalesce("unit", zeros).alias("unit"))
    pairs = _blocks(units, ITEM, recipes, "all_").crossJoin(_blocks(known, USER, ratings, ""))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                yield best_of_block(
                    b.all_recipe_id, b.all_unit.reshape(-1, size), b.user_id, b.recipe_id, b.rating, b.unit.reshape(-1, size), n
                )

    tops = pairs.mapInPandas(score, f"{USER} long, {ITEM} long, prediction double, similarity double")
    place = Window.partitionBy(USER).orderBy(F.round("prediction", 6).desc(), F.round("similarity", 9).desc(), ITEM)
    return tops.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= n).select(USER, "rank", ITEM, "prediction", "similarity")
