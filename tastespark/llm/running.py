"""Running totals over a globally sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage


def running_totals(df: DataFrame, order: list[Column], amounts: dict[str, str]) -> DataFrame:
    """Add the total of each amount over all earlier rows in ``order``.

    ``amounts`` maps new column names to numeric columns; ``row_index`` (from
    0) is always added.  The table is range-partitioned and written to the
    shared folder once, so that partition numbers stay fixed.  Each partition
    then needs only its own rows and the sums of the partitions before it:
    one row per partition, which is all that meets in one task or is broadcast.

    Rows equal in ``order`` are told apart by a row number, so a value that
    fills a large part of the table is still split over partitions.  An empty
    table gives an empty result.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    amounts = {**amounts, "row_index": "_one"}
    tied = df.withColumn("_one", F.lit(1).cast("long")).withColumn("_tie", F.monotonically_increasing_id())
    laid = cut_lineage(tied.repartitionByRange(parts, *order, F.col("_tie")).withColumn("_part", F.spark_partition_id()))

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = laid.groupBy("_part").agg(*[F.sum(c).alias(f"_sum_{name}") for name, c in amounts.items()])
    offsets = sums.select(
        "_part", *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in amounts]
    )
    inside = Window.partitionBy("_part").orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, -1)
    within = laid.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{name}") for name, c in amounts.items()])
    joined = within.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, *[(F.col(f"_in_{name}") + F.col(f"_off_{name}")).alias(name) for name in amounts])
