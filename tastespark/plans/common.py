"""Shared inputs of the jobs and where they write."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tastespark.functions.storage import shared_dir
from tastespark.operators.ratings import active_users, ratings_snapshot, users_frame
from tastespark.sources.lines import (
    indexed_layout,
    mean_ratings,
    parse_indexed_lines,
    parse_short_lines,
    short_layout,
)
from tastespark.sources.recipes import parse_nutrition
from tastespark.sources.tables import read_table

# Size of the target cohort for jobs whose output grows with users x recipes.
COHORT_SIZE = 25


def new_output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A folder that does not exist yet, for one run of job ``name``.

    Each run writes a fresh folder (named by time and a random suffix) so that
    a job never deletes earlier output.
    """
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/{name}"
    return f"{base}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-ratings snapshot of the folder's interactions."""
    return ratings_snapshot(read_table(spark, data_dir, "interactions"))


def cohort(spark: SparkSession, r: DataFrame, size: int = COHORT_SIZE) -> DataFrame:
    """The most active users, as a small ``user_id`` table."""
    return users_frame(spark, active_users(r, size))


def short_line_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings from the short-layout line export, repeated pairs averaged."""
    lines = short_layout(read_table(spark, data_dir, "interaction_lines"))
    return mean_ratings(parse_short_lines(lines))


def indexed_line_ratings(spark: SparkSession, data_dir: str, item_col: str) -> DataFrame:
    """Ratings from the indexed-layout export, keyed by ``recipe_id`` or ``recipe_index``.

    The result always names the item column ``recipe_id`` so that the item
    operators apply unchanged.
    """
    lines = indexed_layout(read_table(spark, data_dir, "interaction_lines"))
    m = mean_ratings(parse_indexed_lines(lines), item_col)
    return m.withColumnRenamed(item_col, "recipe_id") if item_col != "recipe_id" else m


def nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_nutrition(read_table(spark, data_dir, "recipes"))
