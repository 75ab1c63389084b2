"""Parsing of recipe metadata: nutrition vectors and ingredient token lists.

Both come as bracketed text lists.  Parsing uses string functions only; the
list entries are checked one by one with a strict number pattern, so a list of
six numbers, ``[]``, ``nan`` or a null all give no vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# leading dot), optional exponent.  "nan", "inf" and empty entries do not match.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
N_NUTRITION = 7


def _list_entries(text: Column) -> Column:
    """Entries between the outer brackets, split on commas and trimmed."""
    inner = F.regexp_extract(F.trim(text), r"\A\[(.*)\]\z", 1)
    return F.transform(F.split(inner, ",", -1), lambda e: F.trim(e))


def nutrition_features(text: Column, n: int = N_NUTRITION) -> Column:
    """The first ``n`` numbers of a bracketed list, or null when unreadable."""
    t = F.trim(text)
    entries = _list_entries(t)
    head = F.slice(entries, 1, n)
    ok = (
        t.startswith("[")
        & t.endswith("]")
        & (F.size(entries) >= n)
        & F.forall(head, lambda e: e.rlike(DECIMAL_NUMBER))
    )
    values = F.transform(head, lambda e: e.cast("double"))
    finite = F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(F.coalesce(ok, F.lit(False)), F.when(finite, values))


def parse_nutrition(recipes: DataFrame, item_col: str = "recipe_id",
                    text_col: str = "nutrition") -> DataFrame:
    """``(item, features array<double>)`` for recipes whose list has 7 readable numbers.

    Re-exported copies of a recipe are identical, so one row per item is kept.
    """
    parsed = recipes.select(
        F.col(item_col).alias(item_col), nutrition_features(F.col(text_col)).alias("features")
    ).filter(F.col("features").isNotNull() & F.col(item_col).isNotNull())
    return parsed.dropDuplicates([item_col])


def parse_token_list(text: Column) -> Column:
    """Trimmed entries of a bracketed list, in order, repeats kept, no empty tokens."""
    t = F.trim(F.coalesce(text, F.lit("")))
    inner = F.regexp_replace(F.regexp_replace(t, r"\A\[", ""), r"\]\z", "")
    tokens = F.transform(F.split(inner, ",", -1), lambda e: F.trim(e))
    return F.filter(tokens, lambda e: e != "")


def parse_item_tokens(df: DataFrame, item_col: str = "recipe_id",
                      text_col: str = "ingredient_ids") -> DataFrame:
    """``(item, tokens array<string>)`` from a bracketed token column, selected by name."""
    return df.select(F.col(item_col), parse_token_list(F.col(text_col)).alias("tokens"))


def read_recipe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered recipe CSV export whose quoted fields may span lines."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
