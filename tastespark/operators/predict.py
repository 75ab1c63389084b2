"""Rating prediction from item similarities, and top-n recommendation.

Every predictor returns ``sum(sim * r) / sum(sim)`` over a user's own raw
ratings ``r`` of neighbouring recipes; no mean is added back.  They differ in
which neighbours count:

* ``predict_unrated``: all rated neighbours with ``sim > min_sim``, for the
  recipes the user has not rated;
* ``predict_rated``: the same for each recipe the user rated, from the user's
  other ratings (in-sample evaluation);
* ``predict_top_k``: only the ``k`` most similar rated neighbours;
* ``predict_zero_fill``: the recipe's ``n`` most similar neighbours whether
  rated or not, an unrated neighbour counting as 0.

Predictions of unrated recipes are worked out in blocks of users and targets
(:mod:`tastespark.operators.scoring`): a popular recipe is rated by many users and
has many neighbours, and its (rater, neighbour) combinations are too many to
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastespark.operators.pair_blocks import rated_terms
from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.scoring import BLOCK_RATINGS, best, counted, every, score_unrated
from tastespark.operators.similarity import MIN_SIM, symmetrize
from tastespark.operators.skew import DEFAULT_HOT_ROWS_PAIRS, salted_join


PREDICTIONS = f"{USER} long, {ITEM} long, prediction double"


def _neighbours(sims: DataFrame, min_sim: float | None) -> DataFrame:
    """Similarities above ``min_sim`` (any, if None) in both directions."""
    return symmetrize(sims if min_sim is None else sims.filter(F.col("sim") > min_sim))


def _weighted_mean(rows: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return rows.groupBy(*by, USER, ITEM).agg(
        F.sum(F.col("sim") * F.col("rating")).alias("_num"),
        F.sum("sim").alias("_den"),
    )


def _summed(terms: DataFrame) -> DataFrame:
    """Predictions from sums that several blocks hold."""
    return terms.groupBy(USER, ITEM).agg((F.sum("num") / F.sum("den")).alias("prediction"))


def predict_unrated(sims: DataFrame, history: DataFrame, min_sim: float = MIN_SIM,
                    hot_rows: int = BLOCK_RATINGS, n: int | None = None) -> DataFrame:
    """Predictions for recipes the users have not rated.

    ``history`` holds the target users' ``(user_id, recipe_id, rating)``.  With
    ``n``, only predictions that can be among a user's ``n`` best are returned;
    :func:`recommend_top_n` takes the best of them.  ``hot_rows`` ratings make a
    block of users, whose predictions are worked out together.
    """
    return score_unrated(_neighbours(sims, min_sim), history, every if n is None else best(n), PREDICTIONS, block_ratings=hot_rows)


def count_unrated(sims: DataFrame, history: DataFrame, asked: DataFrame, min_sim: float = MIN_SIM,
                  hot_rows: int = BLOCK_RATINGS) -> DataFrame:
    """``user_id, prediction, n``: how many of the predictions of :func:`predict_unrated` have a value.

    ``asked`` holds ``(user_id, prediction)``.  Only the asked values are told
    apart (rounded to 6 decimals); all predictions between two of a user's asked
    values are counted together, at a value between them.
    """
    values = asked.select(USER, F.col("prediction").alias("value"))
    return score_unrated(_neighbours(sims, min_sim), history, counted, f"{USER} long, prediction double, n long", asked=values, block_ratings=hot_rows)


def predict_rated(sims: DataFrame, history: DataFrame, targets: DataFrame | None = None,
                  min_sim: float = MIN_SIM, hot_rows: int = DEFAULT_HOT_ROWS_PAIRS,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Predict ``targets`` (default: every rating in ``history``) from the user's other ratings.

    The candidate neighbours of a target recipe are the user's rated recipes
    other than itself, so the plan pairs each target with the user's own rows
    and looks each pair up in the undirected similarity table; it never expands
    a recipe's full neighbour list.  For all of ``history`` that happens in blocks
    of recipes, otherwise through a salted join on the user.
    ``targets`` may be held-out ``(user_id, recipe_id)`` pairs.  ``by`` names
    extra key columns of ``sims`` (e.g. an LSH setting) that split the
    predictions into independent versions, all computed in one pass.

    For all ratings from which the similarities come, ``sims`` may also be what
    ``item_cosine(..., for_raters=True)`` returns, so that no pair is shuffled.
    """
    if "den" in sims.columns:
        return _summed(sims)
    s = sims.select(*by, "item_a", "item_b", "sim").filter(F.col("sim") > min_sim)
    if targets is None and not by:
        return _summed(rated_terms(s, history))
    right = history.select(USER, F.col(ITEM).alias("_j"), "rating")
    if targets is None:
        # Two rated recipes are each other's neighbours: their pair is looked up once.
        left = history.select(USER, F.col(ITEM).alias("_t"), F.col("rating").alias("_own"))
        pairs = salted_join(left, right, [USER], spread_cols=["_t"], hot_rows=hot_rows).filter(F.col("_t") < F.col("_j"))
        found = pairs.withColumnsRenamed({"_t": "item_a", "_j": "item_b"}).join(s, ["item_a", "item_b"])
        both = F.array(
            F.struct(F.col("item_a").alias(ITEM), F.col("rating")), F.struct(F.col("item_b").alias(ITEM), F.col("_own").alias("rating"))
        )
        rows = found.select(*by, USER, "sim", F.inline(both))
    else:
        left = targets.select(USER, F.col(ITEM).alias("_t"))
        pairs = salted_join(left, right, [USER], spread_cols=["_t"], hot_rows=hot_rows).filter(F.col("_t") != F.col("_j"))
        keyed = pairs.select(
            USER,
            F.col("_t").alias(ITEM),
            "rating",
            F.least("_t", "_j").alias("item_a"),
            F.greatest("_t", "_j").alias("item_b"),
        )
        rows = keyed.join(s, ["item_a", "item_b"])
    return _weighted_mean(rows, by).select(
        *by, USER, ITEM, (F.col("_num") / F.col("_den")).alias("prediction")
    )


def predict_top_k(sims: DataFrame, history: DataFrame, k: int = 2, positive_only: bool = True,
                  min_sim: float = MIN_SIM, hot_rows: int = BLOCK_RATINGS) -> DataFrame:
    """Predict unrated recipes from only the ``k`` most similar rated neighbours.

    Neighbours are ordered by similarity rounded to 9 decimals, descending,
    then by smaller recipe id.  With ``positive_only`` only ``sim > min_sim``
    qualifies; otherwise any sign does, and a result whose similarity sum is
    within ``min_sim`` of 0 is dropped rather than divided.
    """
    return score_unrated(
        _neighbours(sims, min_sim if positive_only else None), history, every, PREDICTIONS, k=k,
        min_den=0.0 if positive_only else min_sim, block_ratings=hot_rows,
    )


def predict_zero_fill(top_neighbours: DataFrame, history: DataFrame, grid: DataFrame) -> DataFrame:
    """Score every (user, recipe) of ``grid`` from the recipe's top neighbours.

    ``top_neighbours`` is ``(recipe_id, rank, neighbor_id, sim)``, the same for
    every user; a neighbour the user never rated counts as rating 0, and a zero
    (or missing) similarity sum gives prediction 0.
    """
    g = grid.select(USER, ITEM).join(top_neighbours.select(ITEM, "neighbor_id", "sim"), ITEM, "left")
    h = history.select(USER, F.col(ITEM).alias("neighbor_id"), F.col("rating").alias("_r"))
    filled = g.join(h, [USER, "neighbor_id"], "left")
    agg = filled.groupBy(USER, ITEM).agg(
        F.sum(F.col("sim") * F.coalesce(F.col("_r"), F.lit(0.0))).alias("_num"),
        F.sum("sim").alias("_den"),
    )
    den = F.coalesce(F.col("_den"), F.lit(0.0))
    return agg.select(
        USER,
        ITEM,
        F.when(den == 0, F.lit(0.0)).otherwise(F.col("_num") / den).alias("prediction"),
    )


def recommend_top_n(predictions: DataFrame, n: int | None = 5, ascending: bool = False) -> DataFrame:
    """Keep each user's ``n`` best predictions with rank 1..n; all of them if ``n`` is None.

    Order is the prediction rounded to 6 decimals (descending unless
    ``ascending``), ties by smaller recipe id.  The ``row_number() <= n``
    filter is planned with a partial per-user limit before the shuffle.
    """
    p = F.round("prediction", 6)
    w = Window.partitionBy(USER).orderBy(p.asc() if ascending else p.desc(), F.col(ITEM))
    return (
        predictions.withColumn("rank", F.row_number().over(w))
        .filter(F.lit(True) if n is None else F.col("rank") <= n)
        .select(USER, F.col("rank").cast("int").alias("rank"), ITEM, "prediction")
    )
