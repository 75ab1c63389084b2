"""Content profiles: describe each rated recipe by a small dense vector.

A profile vector holds the user's rating followed by content values: the
review's date code, or the recipe's seven nutrition numbers.  Similarity of
two recipes is then the cosine of their vectors, and since the rating is part
of the vector, similarities are per user and never mix across users: every
join and grouping key below includes ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.columns import date_code
from tastespark.operators.ratings import ITEM, USER, restrict_users
from tastespark.operators.similarity import MIN_SIM
from tastespark.operators.skew import DEFAULT_HOT_ROWS_PAIRS, salted_join

FEATURE_DIMS = [f"f{i}" for i in range(1, 8)]


def date_vectors(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """``(user_id, recipe_id, rating, vec)`` with vec = [rating, date code]; dated rows only."""
    r = restrict_users(ratings, users).filter(F.col("rated_on").isNotNull())
    return r.select(
        USER, ITEM, "rating", F.array(F.col("rating"), date_code(F.col("rated_on"))).alias("vec")
    )


def nutrition_vectors(ratings: DataFrame, nutrition: DataFrame,
                      users: DataFrame | None = None) -> DataFrame:
    """vec = [rating, f1..f7]; recipes without a nutrition vector drop out."""
    r = restrict_users(ratings, users).select(USER, ITEM, "rating")
    return r.join(nutrition.select(ITEM, "features"), ITEM).select(
        USER, ITEM, "rating", F.concat(F.array(F.col("rating")), F.col("features")).alias("vec")
    )


def profile_rows(vectors: DataFrame, dims: list[str]) -> DataFrame:
    """Unpivot vectors into ``(user_id, recipe_id, dim, value)`` rows."""
    return vectors.select(
        USER,
        ITEM,
        F.inline(
            F.arrays_zip(F.array(*[F.lit(d) for d in dims]).alias("dim"), F.col("vec").alias("value"))
        ),
    ).select(USER, ITEM, "dim", F.col("value").cast("double").alias("value"))


def date_profile(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    return profile_rows(date_vectors(ratings, users), ["rating", "date"])


def nutrition_profile(ratings: DataFrame, nutrition: DataFrame,
                      users: DataFrame | None = None) -> DataFrame:
    return profile_rows(nutrition_vectors(ratings, nutrition, users), ["rating", *FEATURE_DIMS])


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict_rated_by_profile(vectors: DataFrame, min_sim: float = MIN_SIM,
                             hot_rows: int = DEFAULT_HOT_ROWS_PAIRS) -> DataFrame:
    """In-sample predictions from per-user profile cosine.

    Each of a user's recipes is predicted from the user's other recipes with
    ``sim > min_sim`` as the sim-weighted mean of the user's ratings.  The
    user's rows are paired by a salted self-join; the cosine of two small dense
    vectors is computed inline on each pair row.
    """
    base = vectors.withColumn("_norm", F.sqrt(_dot(F.col("vec"), F.col("vec"))))
    left = base.select(USER, F.col(ITEM).alias("_t"), F.col("vec").alias("_vt"), F.col("_norm").alias("_nt"))
    right = base.select(
        USER, F.col(ITEM).alias("_j"), F.col("vec").alias("_vj"), F.col("_norm").alias("_nj"), "rating"
    )
    j = salted_join(left, right, [USER], spread_cols=["_t"], hot_rows=hot_rows).filter(
        F.col("_t") != F.col("_j")
    )
    prod = F.col("_nt") * F.col("_nj")
    sim = F.when(prod == 0, F.lit(0.0)).otherwise(_dot(F.col("_vt"), F.col("_vj")) / prod)
    rows = j.select(USER, F.col("_t").alias(ITEM), sim.alias("sim"), "rating").filter(
        F.col("sim") > min_sim
    )
    return rows.groupBy(USER, ITEM).agg(
        (F.sum(F.col("sim") * F.col("rating")) / F.sum("sim")).alias("prediction")
    )
