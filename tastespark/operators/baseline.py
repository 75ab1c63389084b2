"""Bias baseline: how high a user rates and a recipe is rated, fitted together.

The biases ``b`` minimise the squared error of ``mean + user bias + recipe
bias`` over all ratings plus ``penalty`` times their own squares.  Given the
recipe biases, each user's best bias is a plain average, so users are taken out
and only the recipes' equations are left.  These are solved by conjugate
gradients: a step sends one number for each recipe to the ratings, sums them
for each user and sums the results for each recipe again.  Both sums are
combined before the shuffle, so a popular recipe costs no more than others.

No eigenvalue of the recipes' equations is below the penalty.  The length of
what is left of them, divided by the penalty, therefore bounds the error of
every bias, and that bound ends the loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.operators.ratings import ITEM, USER


@dataclass
class Biases:
    """A fitted baseline: ``users (user_id, bias)`` and ``recipes (recipe_id, bias)``."""

    mean: float | None
    users: DataFrame
    recipes: DataFrame
    steps: int

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``prediction``; a user or recipe without ratings has bias 0.

        It is null if the baseline was fitted to no ratings at all.
        """
        u = self.users.withColumnRenamed("bias", "_user_bias")
        i = self.recipes.withColumnRenamed("bias", "_recipe_bias")
        zero = F.lit(0.0)
        total = F.lit(self.mean).cast("double") + F.coalesce("_user_bias", zero) + F.coalesce("_recipe_bias", zero)
        joined = pairs.join(u, USER, "left").join(i, ITEM, "left")
        return joined.select(*pairs.columns, total.alias("prediction"))


def fit_biases(ratings: DataFrame, penalty: float = 10.0, tolerance: float = 1e-5) -> Biases:
    """Fit one bias for each user and recipe of ``ratings (user_id, recipe_id, rating)``.

    ``tolerance`` bounds the error of every single bias, in rating points.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    mean = ratings.agg(F.avg("rating")).first()[0]
    off = F.col("rating") - F.lit(mean).cast("double")
    users = ratings.groupBy(USER).agg((1 / (penalty + F.count("rating"))).alias("share"), F.sum(off).alias("total"))
    rows = cut_lineage(ratings.select(USER, ITEM, off.alias("off")).join(users, USER))

    def summed(values: DataFrame) -> DataFrame:
        """Per user, the sum of a number that each of their recipes has."""
        return rows.select(USER, ITEM).join(values, ITEM).groupBy(USER).agg(F.sum("value").alias("value"))

    weight = penalty + F.count("off")
    state = cut_lineage(
        rows.groupBy(ITEM).agg(weight.alias("weight"), F.sum(F.col("off") - F.col("share") * F.col("total")).alias("left"))
        .select(ITEM, "weight", F.lit(0.0).alias("bias"), "left", (F.col("left") / F.col("weight")).alias("way"))
    )
    steps = 0
    rest = state.agg(F.sum(F.col("left") * F.col("left"))).first()[0] or 0.0
    while rest > (penalty * tolerance) ** 2:
        back = rows.select(USER, ITEM, "share").join(summed(state.select(ITEM, F.col("way").alias("value"))), USER)
        pull = back.groupBy(ITEM).agg(F.sum(F.col("share") * F.col("value")).alias("pull"))
        state = cut_lineage(state.join(pull, ITEM).withColumn("image", F.col("weight") * F.col("way") - F.col("pull")).drop("pull"))
        left, image, way, w = (F.col(c) for c in ("left", "image", "way", "weight"))
        s = state.agg(
            F.sum(left * left / w).alias("now"), F.sum(way * image).alias("bend"), F.sum(left * left).alias("ll"),
            F.sum(left * image).alias("li"), F.sum(image * image).alias("ii"),
            F.sum(left * image / w).alias("liw"), F.sum(image * image / w).alias("iiw"),
        ).first()
        far = s["now"] / s["bend"]
        turn = (s["now"] - 2 * far * s["liw"] + far * far * s["iiw"]) / s["now"]
        rest = s["ll"] - 2 * far * s["li"] + far * far * s["ii"]
        ahead = left - far * image
        state = state.select(ITEM, "weight", (F.col("bias") + far * way).alias("bias"), ahead.alias("left"), (ahead / w + turn * way).alias("way"))
        steps += 1
    recipes = cut_lineage(state.select(ITEM, "bias"))
    given = summed(recipes.withColumnRenamed("bias", "value"))
    fitted = users.join(given, USER).select(USER, (F.col("share") * (F.col("total") - F.col("value"))).alias("bias"))
    return Biases(mean, cut_lineage(fitted), recipes, steps)
