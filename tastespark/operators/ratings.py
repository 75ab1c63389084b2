"""Ratings: the current-rating snapshot, per-key statistics and centring.

The snapshot is the one table every similarity job reads.  All statistics here
are algebraic aggregates (count, sum, max of a struct, population variance),
which Spark combines map-side, so a recipe holding a tenth of all ratings is
aggregated as cheaply as any other.  Attaching a statistic back to the rating
rows is an equi-join against a table with one row per key; Spark's adaptive
execution broadcasts that table when its measured size is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.columns import parse_iso_date

USER = "user_id"
ITEM = "recipe_id"


def users_frame(spark: SparkSession, users: Iterable[int]) -> DataFrame:
    """A one-column ``user_id`` DataFrame from an explicit list of ids."""
    return spark.createDataFrame([(int(u),) for u in users], f"{USER} bigint")


def restrict_users(df: DataFrame, users: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``user_id`` is in ``users`` (all rows when ``users`` is None)."""
    if users is None:
        return df
    return df.join(users.select(USER).distinct(), USER, "left_semi")


def target_users(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """The target-user table: ``users`` itself, or every user of ``ratings``."""
    if users is None:
        return ratings.select(USER).distinct()
    return users.select(USER).distinct()


def ratings_snapshot(interactions: DataFrame) -> DataFrame:
    """One current rating per (user, recipe) from raw interaction rows.

    Valid rows have a user, a recipe and a rating of at least 0 (0 is a review
    without stars and counts as a rating).  The current row of a key is the
    latest ``logged_at``, then the greater rating, then the later ``rated_on``
    text, null counting as earliest: exactly the maximum of the struct
    ``(logged_at, rating, rated_on)``, since structs compare field by field
    with nulls first.  Exact copies therefore collapse to one row.
    """
    valid = interactions.filter(
        F.col(USER).isNotNull()
        & F.col(ITEM).isNotNull()
        & F.col("rating").isNotNull()
        & (F.col("rating") >= 0)
    )
    best = valid.groupBy(USER, ITEM).agg(
        F.max(F.struct("logged_at", "rating", "rated_on")).alias("_w")
    )
    return best.select(
        USER,
        ITEM,
        F.col("_w.rating").cast("double").alias("rating"),
        parse_iso_date(F.col("_w.rated_on")).alias("rated_on"),
        F.col("_w.logged_at").alias("logged_at"),
    )


def shift_ratings(ratings: DataFrame, by: float = -1.0) -> DataFrame:
    """Add a constant to every rating (the export moves 0..5 to -1..4)."""
    return ratings.select(USER, ITEM, (F.col("rating") + F.lit(float(by))).alias("rating"))


def item_stats(ratings: DataFrame, item_col: str = ITEM) -> DataFrame:
    """Count, sum and mean of ratings per item."""
    return ratings.groupBy(item_col).agg(
        F.count("rating").alias("n"),
        F.sum("rating").alias("total"),
    ).withColumn("mean", F.col("total") / F.col("n"))


def user_stats(ratings: DataFrame) -> DataFrame:
    """Count, mean, smallest and largest rating per user."""
    return ratings.groupBy(USER).agg(
        F.count("rating").alias("n"),
        F.avg("rating").alias("mean"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def key_moments(ratings: DataFrame, by: str, value_col: str = "rating") -> DataFrame:
    """Per key: mean, raw L2 norm and centred L2 norm of ``value_col``.

    The centred norm is ``sqrt(n * var_pop)``, i.e. the root of the summed
    squared deviations, computed in the same single aggregation as the mean by
    Spark's numerically stable central-moment aggregate.  It is exactly 0 when
    all of a key's values are equal.
    """
    v = F.col(value_col)
    return ratings.groupBy(by).agg(
        F.avg(v).alias("_mean"),
        F.sqrt(F.sum(v * v)).alias("norm_raw"),
        F.sqrt(F.var_pop(v) * F.count(v)).alias("norm_centred"),
    )


def centre(ratings: DataFrame, by: str = ITEM, value_col: str = "rating") -> DataFrame:
    """Add ``centred`` = value minus its key's mean, plus both norms of the key.

    ``by`` is the key whose mean is removed: the recipe for item-to-item
    similarity, the user for user-to-user similarity.  A key with a single
    rating gets 0.
    """
    moments = key_moments(ratings, by, value_col)
    return (
        ratings.join(moments, by)
        .withColumn("centred", F.col(value_col) - F.col("_mean"))
        .drop("_mean")
    )


def centred_ratings(ratings: DataFrame, by: str = ITEM) -> DataFrame:
    """``(user_id, recipe_id, rating, centred)`` centred by recipe or by user."""
    return centre(ratings, by).select(USER, ITEM, "rating", "centred")


def item_norms(ratings: DataFrame) -> DataFrame:
    """Raw and item-centred L2 norm of every recipe over all its raters."""
    return key_moments(ratings, ITEM).select(ITEM, "norm_raw", "norm_centred")


def user_history(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """The target users' rated recipes with their raw ratings."""
    return restrict_users(ratings, users).select(USER, ITEM, "rating")


def coverage_counts(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per target user: users overall, recipes rated, and recipes left to predict.

    The two global totals are one-row aggregates read as scalars; the per-user
    counts are a grouped count, right-joined to the target list so a target
    without ratings gets 0.
    """
    totals = ratings.agg(
        F.countDistinct(USER).alias("n_users"), F.countDistinct(ITEM).alias("n_items")
    ).first()
    targets = target_users(ratings, users)
    rated = restrict_users(ratings, users).groupBy(USER).agg(F.count(F.lit(1)).alias("n_rated"))
    n_rated = F.coalesce(F.col("n_rated"), F.lit(0)).cast("bigint")
    return targets.join(rated, USER, "left").select(
        USER,
        F.lit(totals["n_users"]).cast("bigint").alias("n_users"),
        n_rated.alias("n_rated"),
        (F.lit(totals["n_items"]).cast("bigint") - n_rated).alias("n_unrated"),
    )


def active_users(ratings: DataFrame, n: int) -> list[int]:
    """Ids of the ``n`` users with the most ratings (ties by smaller id).

    This is a bounded target cohort for jobs whose output is a users-by-recipes
    grid.  ``orderBy().limit()`` plans as a distributed top-k, so only ``n``
    rows reach the driver.
    """
    top = (
        ratings.groupBy(USER)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(USER))
        .limit(n)
    )
    return [r[USER] for r in top.collect()]


def unrated_items(ratings: DataFrame, users: DataFrame | list[int]) -> DataFrame:
    """For each target user, every recipe of ``ratings`` the user has not rated.

    ``users`` is a table with ``user_id`` or a list of ids, of any length.  The
    output is a users-by-recipes grid by definition; rated pairs are removed
    with an anti-join.
    """
    targets = users if isinstance(users, DataFrame) else users_frame(ratings.sparkSession, users)
    grid = targets.select(USER).distinct().crossJoin(ratings.select(ITEM).distinct())
    return grid.join(ratings.select(USER, ITEM), [USER, ITEM], "left_anti")
