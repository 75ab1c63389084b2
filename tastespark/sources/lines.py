"""Line-by-line parsing of the interaction CSV exports.

Two layouts exist.  The short layout (``user_id,recipe_id,date,rating,review``)
carries the recipe in field 1.  The indexed layout
(``user_id,recipe_id,date,rating,u,i``) also carries a dense recipe index in
field 5.  Lines are split on every comma, quotes mean nothing, and trailing
empty fields are discarded (as ``String.split`` does on the JVM).  A line is
valid when it is not a header, has more than 3 fields, fields 0 and 1 are digit
runs that fit 64 bits and field 3 is an unsigned decimal; the indexed layout
additionally needs a digit field 5.  Review text that spans several physical
lines simply yields invalid continuation lines.

Everything is a narrow projection of the line table, so parsing runs in one
codegen stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.columns import UNSIGNED_DECIMAL, is_long_digits, parse_iso_date

LINE_SCHEMA = "file string, line_no bigint, line string"
SHORT_PREFIX = "interactions_raw-"
INDEXED_PREFIX = "interactions_train-"
HEADER_PREFIX = "user_id"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line)`` rows of the text files under ``path``, of any size.

    A line ends at a line feed, a carriage return, or a carriage return with
    line feed; line ends are not part of the line.  Spark splits large files
    over tasks, and a line belongs to the split in which it begins, so the
    rows do not depend on how a file is divided.  ``file`` is the name without
    the folder.
    """
    # Spark gives the name as in an address, with some characters escaped.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path).select(name.alias("file"), F.col("value").alias("line"))


def parse_exports(lines: DataFrame) -> DataFrame:
    """``(file, user_id, recipe_id, rated_on, rating)`` of the valid lines of both layouts.

    The fields that both layouts share stand in the same places, so one check
    fits them all; later fields are ignored.
    """
    numbered = lines.select("file", F.lit(None).cast("bigint").alias("line_no"), "line")
    return parse_short_lines(numbered).drop("line_no")


def _fields(line: Column) -> Column:
    # Split on every comma; dropping trailing commas first discards trailing
    # empty fields.  An empty line keeps one empty field, which is still
    # "at most 3 fields".
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",", -1)


def with_checks(lines: DataFrame, indexed: Column | bool) -> DataFrame:
    """Add the parsed fields and the first failing check as ``reason``.

    ``reason`` is null for a valid line and for a header line; ``is_header``
    tells those apart.  ``indexed`` says per row (or for all rows) whether the
    indexed layout's field-5 check applies.
    """
    f = F.col("_f")
    indexed_col = indexed if isinstance(indexed, Column) else F.lit(bool(indexed))
    reason = (
        F.when(F.size(f) <= 3, "few_fields")
        .when(~is_long_digits(F.get(f, 0)), "bad_user")
        .when(~is_long_digits(F.get(f, 1)), "bad_recipe")
        .when(~F.coalesce(F.get(f, 3).rlike(UNSIGNED_DECIMAL), F.lit(False)), "bad_rating")
        .when(indexed_col & ~is_long_digits(F.coalesce(F.get(f, 5), F.lit(""))), "bad_index")
    )
    return (
        lines.withColumn("_f", _fields(F.col("line")))
        .withColumn("is_header", F.col("line").startswith(HEADER_PREFIX))
        .withColumn("reason", F.when(~F.col("is_header"), reason))
    )


def _typed(checked: DataFrame, indexed: bool) -> DataFrame:
    f = F.col("_f")
    cols = [
        "file",
        "line_no",
        F.get(f, 0).cast("bigint").alias("user_id"),
        F.get(f, 1).cast("bigint").alias("recipe_id"),
    ]
    if indexed:
        cols.append(F.get(f, 5).cast("bigint").alias("recipe_index"))
    cols += [
        parse_iso_date(F.get(f, 2)).alias("rated_on"),
        F.get(f, 3).cast("double").alias("rating"),
    ]
    return checked.filter(~F.col("is_header") & F.col("reason").isNull()).select(*cols)


def parse_short_lines(lines: DataFrame) -> DataFrame:
    """Valid short-layout lines as ``(file, line_no, user_id, recipe_id, rated_on, rating)``."""
    return _typed(with_checks(lines, False), indexed=False)


def parse_indexed_lines(lines: DataFrame) -> DataFrame:
    """Valid indexed-layout lines, adding ``recipe_index`` from field 5."""
    return _typed(with_checks(lines, True), indexed=True)


def short_layout(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file").startswith(SHORT_PREFIX))


def indexed_layout(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("file").startswith(INDEXED_PREFIX))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line that its layout's reader drops, with the first reason.

    Files named like the indexed export use the indexed checks; all other
    files use the short-layout checks.
    """
    checked = with_checks(lines, F.col("file").startswith(INDEXED_PREFIX))
    return checked.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")


def mean_ratings(parsed: DataFrame, item_col: str = "recipe_id") -> DataFrame:
    """Collapse repeated (user, item) lines: mean rating and latest non-null date.

    The aggregation is algebraic (sum, count, max), so Spark combines it
    map-side before the shuffle and a popular item costs no more than others.
    """
    return parsed.groupBy("user_id", item_col).agg(
        F.avg("rating").alias("rating"), F.max("rated_on").alias("rated_on")
    )
