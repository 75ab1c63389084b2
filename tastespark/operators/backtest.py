"""Backtest over time: each year's ratings predicted from the years before.

A similarity table for each year would pair all ratings once a year.  Here they
are paired once.  Two ratings of a user count for the similarity of their
recipes from the year after the later one on, and they are a test for the year
of the later one.  So each pair of recipes is laid out by year, and running
sums over the years before give the similarity that its tests need.

The sums are those of the raw ratings.  Means change every year, and a centred
dot product follows from raw sums and the means of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.similarity import MIN_SIM, co_rated_pairs


def recipe_history(dated: DataFrame) -> DataFrame:
    """``recipe_id, year, n, mean, length``: what was known of a recipe before each year.

    ``length`` is the norm of its centred ratings.  There is a row for every
    year after its first up to the last year of the table.
    """
    year = F.col("year")
    own = dated.groupBy(ITEM, "year").agg(
        F.count("rating").alias("c"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q")
    )
    last = dated.agg(F.max("year").alias("last"))
    span = Window.partitionBy(ITEM).orderBy("year")
    upto = span.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = own.crossJoin(last).select(
        ITEM, F.sum("c").over(upto).alias("n"), F.sum("s").over(upto).alias("s"), F.sum("q").over(upto).alias("q"),
        "year", F.greatest(year + 1, F.least(F.lead("year").over(span), F.col("last"))).alias("until"),
    ).select(ITEM, "n", "s", "q", F.explode(F.sequence(year + 1, F.col("until"))).alias("year"))
    # Whole ratings give whole sums, so equal ratings have length 0 exactly.
    spread = F.greatest(F.col("n") * F.col("q") - F.col("s") * F.col("s"), F.lit(0.0))
    return known.select(ITEM, "year", "n", (F.col("s") / F.col("n")).alias("mean"), F.sqrt(spread / F.col("n")).alias("length"))


def predictions_by_year(dated: DataFrame, min_sim: float = MIN_SIM) -> DataFrame:
    """``user_id, recipe_id, year, prediction`` for the ratings that earlier years can predict.

    ``dated`` holds ``user_id, recipe_id, rating, year``, one row for each user
    and recipe.
    """
    rows = co_rated_pairs(dated.withColumn("value", F.col("rating")), cols=["value", "year"])
    year = F.greatest("year_a", "year_b")
    before = Window.partitionBy("item_a", "item_b").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    a, b = F.col("value_a"), F.col("value_b")
    summed = rows.withColumn("year", year).select(
        "*", F.count(a).over(before).alias("common"), F.sum(a).over(before).alias("sum_a"),
        F.sum(b).over(before).alias("sum_b"), F.sum(a * b).over(before).alias("sum_ab"),
    )
    tests = summed.filter((F.col("year_a") != F.col("year_b")) & (F.col("common") > 0))
    known = recipe_history(dated)
    for side in "ab":
        tests = tests.join(
            known.select(F.col(ITEM).alias(f"item_{side}"), "year", F.col("mean").alias(f"mean_{side}"), F.col("length").alias(f"length_{side}")),
            [f"item_{side}", "year"],
        )
    mean_a, mean_b = F.col("mean_a"), F.col("mean_b")
    dot = F.col("sum_ab") - mean_b * F.col("sum_a") - mean_a * F.col("sum_b") + F.col("common") * mean_a * mean_b
    lengths = F.col("length_a") * F.col("length_b")
    sim = F.when(lengths == 0, F.lit(0.0)).otherwise(dot / lengths)
    later = F.col("year_a") > F.col("year_b")
    found = tests.select(
        USER, "year", F.when(later, F.col("item_a")).otherwise(F.col("item_b")).alias(ITEM),
        F.when(later, b).otherwise(a).alias("rating"), sim.alias("sim"),
    ).filter(F.col("sim") > min_sim)
    return found.groupBy(USER, ITEM, "year").agg((F.sum(F.col("sim") * F.col("rating")) / F.sum("sim")).alias("prediction"))


def yearly_errors(ratings: DataFrame) -> DataFrame:
    """``year, n_train, n_test, n_predicted, rmse, mae`` for every year with a rating.

    ``ratings`` holds ``rated_on``; rows without a date take no part.
    """
    dated = cut_lineage(ratings.filter("rated_on is not null").select(
        USER, ITEM, F.col("rating").cast("double").alias("rating"), F.year("rated_on").alias("year")
    ))
    diff = F.col("prediction") - F.col("rating")
    errors = predictions_by_year(dated).join(dated, [USER, ITEM, "year"]).groupBy("year").agg(
        F.count(diff).alias("n_predicted"), F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae")
    )
    years = dated.groupBy("year").agg(F.count("rating").alias("n_test"))
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)  # one row a year
    none = F.lit(0).cast("long")
    return years.withColumn("n_train", F.coalesce(F.sum("n_test").over(before), none)).join(errors, "year", "left").select(
        "year", "n_train", "n_test", F.coalesce("n_predicted", none).alias("n_predicted"), "rmse", "mae"
    )
