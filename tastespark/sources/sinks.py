"""Writers: tuple text lines, delimited text and headered CSV.

Each writer targets a folder that the caller guarantees is new (see
``plans.common.new_output_dir``); the ``errorifexists`` mode makes an
accidental reuse fail instead of deleting anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(cols: Sequence[Column | str]) -> Column:
    """``(a,b,c)`` text of the given columns; a null is an empty field."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_tuples(df: DataFrame, path: str, cols: Sequence[Column | str]) -> None:
    """Write one ``(a,b,c)`` line per row as text part files."""
    df.select(tuple_text(cols).alias("value")).write.mode("errorifexists").text(path)


def write_pair_tuples(df: DataFrame, path: str) -> None:
    """Write ``((item_a,item_b),sim)`` lines, the similarity exchange format."""
    value = F.concat(
        F.lit("(("), F.col("item_a").cast("string"), F.lit(","), F.col("item_b").cast("string"),
        F.lit("),"), F.col("sim").cast("string"), F.lit(")"),
    )
    df.select(value.alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write delimited text (tab-separated without header by default)."""
    df.write.mode("errorifexists").option("sep", sep).option("header", header).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder; dates as yyyy-MM-dd, nulls as empty fields."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
