"""Reshape a ratings matrix stored as one array per user into rating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix_to_ratings(df: DataFrame, values_col: str = "ratings", user_col: str = "user_id",
                      item_col: str = "item_id", offset_col: str | None = None) -> DataFrame:
    """``(user, item, rating)`` rows from per-user arrays; items are 1-based positions.

    A wide matrix may come in blocks of columns, one row per user and block;
    ``offset_col`` then holds the number of items before the block.

    Rows may be ragged; null cells (unrated) give no row.  ``posexplode`` runs
    inside the scan's stage, so the reshape is a narrow, shuffle-free map.
    """
    return (
        df.select(
            F.col(user_col),
            (F.col(offset_col) if offset_col else F.lit(0)).alias("_before"),
            F.posexplode(F.col(values_col)).alias("_pos", "_v"),
        )
        .filter(F.col("_v").isNotNull())
        .select(
            F.col(user_col),
            (F.col("_before") + F.col("_pos") + 1).cast("bigint").alias(item_col),
            F.col("_v").cast("double").alias("rating"),
        )
    )
