"""Jobs over the current-ratings snapshot: statistics, centring, targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastespark.operators import ratings as rt
from tastespark.plans.common import COHORT_SIZE, ratings


def ratings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid interactions reduced to one current rating per user and recipe."""
    return ratings(spark, data_dir)


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean rating per recipe."""
    return rt.item_stats(ratings(spark, data_dir)).select("recipe_id", "n", "total", "mean")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, smallest and largest rating per user."""
    return rt.user_stats(ratings(spark, data_dir))


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings minus their recipe's mean."""
    return rt.centred_ratings(ratings(spark, data_dir), by="recipe_id")


def centred_ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings minus their user's mean."""
    return rt.centred_ratings(ratings(spark, data_dir), by="user_id")


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and centred L2 norm per recipe."""
    return rt.item_norms(ratings(spark, data_dir))


def target_user_history(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Rated recipes and raw ratings of the target users (default: every user)."""
    return rt.user_history(ratings(spark, data_dir), users)


def unrated_items(spark: SparkSession, data_dir: str, user_ids: list[int] | None = None,
                  cohort_size: int = COHORT_SIZE) -> DataFrame:
    """Recipes each target user has not rated; default targets are the most active users."""
    r = ratings(spark, data_dir)
    ids = user_ids if user_ids is not None else rt.active_users(r, cohort_size)
    return rt.unrated_items(r, ids)


def coverage_counts(spark: SparkSession, data_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Users overall, recipes rated and recipes left to predict, per target user."""
    return rt.coverage_counts(ratings(spark, data_dir), users)


def shifted_ratings(spark: SparkSession, data_dir: str, by: float = -1.0) -> DataFrame:
    """Current ratings moved by a constant (default -1: 0..5 becomes -1..4)."""
    return rt.shift_ratings(ratings(spark, data_dir), by)
