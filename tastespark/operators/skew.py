"""Joins that stay balanced when one key holds a large share of the rows.

Ratings are heavily skewed: one recipe can hold a tenth of all ratings and one
user hundreds.  A plain shuffle join sends every row of such a key to one task,
and a self-join on it makes that task emit a quadratic number of pairs.
``salted_join`` splits only the hot keys: a key with more than ``hot_rows``
rows on the left is spread over ``ceil(count / hot_rows)`` salt values by a
hash of ``spread_cols``, and the matching right rows are copied once per salt.
Cold keys get salt 0 and no copies, so ordinary data pays only for one
partial count.

What has to be spread is the output: a key with ``n`` rows on the left and
``m`` on the right makes ``n * m`` rows.  No task makes more than ``hot_rows *
m`` of them, and the copies of right rows stay a ``1 / hot_rows`` share of the
output, so a low threshold is cheap.

The hot-key table is broadcast.  It holds the ``MAX_HOT_KEYS`` hottest keys at
most; which keys are split changes the plan, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 2_000
DEFAULT_HOT_ROWS_PAIRS = 2_000
MAX_HOT_KEYS = 100_000


def hot_keys(left: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys of ``left`` with more than ``hot_rows`` rows and their salt count."""
    counts = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hottest = counts.filter(F.col("_n") > hot_rows).orderBy(F.col("_n").desc(), *keys).limit(MAX_HOT_KEYS)
    return hottest.select(
        *keys, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_parts")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_cols: Sequence[str],
    hot_rows: int = DEFAULT_HOT_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``keys`` with hot keys split across tasks.

    Both inputs must name the key columns identically and have no other
    column in common.  ``how`` may be ``inner`` or ``left`` (left rows are
    never copied, so a left join keeps its meaning).
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(left, keys, hot_rows))
    parts = F.col("_parts")
    salted_left = (
        left.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.when(parts.isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*spread_cols), parts.cast("bigint")).cast("int")
            ),
        )
        .drop("_parts")
    )
    copied_right = (
        right.join(hot, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1)))
        .drop("_parts")
    )
    return salted_left.join(copied_right, keys + ["_salt"], how).drop("_salt")
