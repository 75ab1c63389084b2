"""Item-to-item (and user-to-user) cosine similarity on sparse rating vectors.

A recipe is a sparse vector over the users who rated it.  Its dot product with
another recipe runs over their common raters, so only co-rated pairs are ever
formed.  Where all pairs are wanted, they are added up in blocks of recipes
(:mod:`tastespark.operators.pair_blocks`) and never shuffled.  Where only some are,
the rating rows are joined to themselves on the user, keeping ``item_a < item_b``;
each row carries its recipe's norms, so that one aggregation per pair finishes the
cosine.  That join goes through ``salted_join``: a user with very many ratings is
split across tasks instead of emitting all of its pairs from one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastespark.operators.pair_blocks import Pairs, co_rated_sums, cosine_terms
from tastespark.operators.ratings import ITEM, USER, centre
from tastespark.operators.skew import DEFAULT_HOT_ROWS, DEFAULT_HOT_ROWS_PAIRS, salted_join

MIN_SIM = 1e-9


def co_rated_pairs(
    entries: DataFrame,
    by: str = USER,
    item: str = ITEM,
    cols: Sequence[str] = ("value", "norm"),
    anchors: DataFrame | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS_PAIRS,
) -> DataFrame:
    """One row per (by, item_a < item_b) that share ``by``, with ``<col>_a``/``<col>_b``.

    With ``anchors`` (a DataFrame holding an ``item`` column), only pairs with
    at least one item among the anchors are formed.  The anchored rows form the
    left side; a pair of two anchors is kept once, from its smaller item.
    """
    cols = list(cols)
    base = entries.select(by, item, *cols)
    if anchors is not None:
        marks = anchors.select(item).distinct().withColumn("_anchor", F.lit(True))
        base = base.join(marks, item, "left").withColumn(
            "_anchor", F.coalesce(F.col("_anchor"), F.lit(False))
        )
        extra = ["_anchor"]
    else:
        extra = []
    left = base.select(
        by, F.col(item).alias("_l"), *[F.col(c).alias(f"{c}_l") for c in cols + extra]
    )
    right = base.select(
        by, F.col(item).alias("_r"), *[F.col(c).alias(f"{c}_r") for c in cols + extra]
    )
    if anchors is not None:
        left = left.filter(F.col("_anchor_l"))
    joined = salted_join(left, right, [by], spread_cols=["_l"], hot_rows=hot_rows)
    l_, r_ = F.col("_l"), F.col("_r")
    if anchors is None:
        return joined.filter(l_ < r_).select(
            by,
            l_.alias("item_a"),
            r_.alias("item_b"),
            *[F.col(f"{c}_l").alias(f"{c}_a") for c in cols],
            *[F.col(f"{c}_r").alias(f"{c}_b") for c in cols],
        )
    keep = (l_ != r_) & (~F.col("_anchor_r") | (l_ < r_))
    swap = l_ > r_
    return joined.filter(keep).select(
        by,
        F.least(l_, r_).alias("item_a"),
        F.greatest(l_, r_).alias("item_b"),
        *[F.when(swap, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_a") for c in cols],
        *[F.when(swap, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_b") for c in cols],
    )


def vector_entries(ratings: DataFrame, centred: bool, by: str = ITEM, dim: str = USER, keep: Sequence[str] = ()) -> DataFrame:
    """Rating rows as ``(dim, item, value, norm)`` for raw or centred vectors.

    ``by`` is the vector's key (the recipe for item similarity) and ``dim`` its
    dimension (the user).  Centring subtracts the key's mean.  ``keep`` names further columns.
    """
    c = centre(ratings, by)
    value = F.col("centred") if centred else F.col("rating")
    norm = F.col("norm_centred") if centred else F.col("norm_raw")
    return c.select(dim, by, value.alias("value"), norm.alias("norm"), *keep)


def pair_cosine(pairs: DataFrame, eps: float | None = None, by=("item_a", "item_b")) -> DataFrame:
    """Aggregate co-rated pair rows into dot, common count and cosine.

    ``sim = dot / (norm_a * norm_b)``, or ``dot / (eps + norm_a * norm_b)`` when
    ``eps`` is given; a zero norm product gives 0.  The norms are functions of
    the item, so ``max`` just carries them through the aggregation.
    """
    agg = pairs.groupBy(*by).agg(
        F.sum(F.col("value_a") * F.col("value_b")).alias("dot"),
        F.count(F.lit(1)).alias("n_common"),
        F.max("norm_a").alias("_na"),
        F.max("norm_b").alias("_nb"),
    )
    prod = F.col("_na") * F.col("_nb")
    den = prod if eps is None else (F.lit(float(eps)) + prod)
    sim = F.when(prod == 0, F.lit(0.0)).otherwise(F.col("dot") / den)
    return agg.withColumn("sim", sim).drop("_na", "_nb")


def item_pair_dots(ratings: DataFrame, centred: bool = True) -> DataFrame:
    """``(item_a, item_b, dot, n_common)`` for every co-rated recipe pair."""
    return co_rated_sums(
        vector_entries(ratings, centred), lambda p: {"dot": p.sum_ab, "n_common": p.common}, "dot double, n_common long"
    )


def item_cosine(
    ratings: DataFrame,
    centred: bool = True,
    eps: float | None = None,
    anchors: DataFrame | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS_PAIRS,
    for_raters: bool = False,
) -> DataFrame:
    """Cosine of every co-rated recipe pair: raw or item-centred, plain or smoothed.

    ``anchors`` (a DataFrame with ``recipe_id``) restricts the pairs to those
    touching the anchor recipes.  Norms always run over all of a recipe's
    ratings, so anchored values equal the full table's.

    A plain cosine is the product of unit vectors, so a pair's rows need no norms.

    ``for_raters`` gives what the plain cosines of all pairs add to the predictions
    of their raters' own ratings, as ``(user_id, recipe_id, num, den)`` for
    :func:`tastespark.operators.predict.predict_rated`, instead of the pairs.
    """
    if for_raters:
        if anchors is not None or eps is not None:
            raise ValueError("for_raters takes the plain cosines of all pairs")
        return cosine_terms(_units(vector_entries(ratings, centred, keep=("rating",))), MIN_SIM)
    if anchors is None:
        return _every_cosine(vector_entries(ratings, centred), eps)
    if eps is None:
        pairs = co_rated_pairs(_units(vector_entries(ratings, centred)), cols=("value",), anchors=anchors, hot_rows=hot_rows)
        return pairs.groupBy("item_a", "item_b").agg(F.sum(F.col("value_a") * F.col("value_b")).alias("sim"))
    pairs = co_rated_pairs(vector_entries(ratings, centred), anchors=anchors, hot_rows=hot_rows)
    return pair_cosine(pairs, eps).select("item_a", "item_b", "sim")


def _units(entries: DataFrame) -> DataFrame:
    """The entries as parts of unit vectors; a vector without length stays 0."""
    return entries.withColumn("value", F.when(F.col("norm") == 0, 0.0).otherwise(F.col("value") / F.col("norm")))


def _every_cosine(entries: DataFrame, eps: float | None) -> DataFrame:
    """Cosine of every co-rated pair, added up in blocks of recipes."""
    if eps is None:
        # The product of unit vectors: no norms are needed.
        return co_rated_sums(_units(entries), lambda p: {"sim": p.sum_ab}, "sim double")
    own = entries.groupBy(ITEM).agg(F.array(F.max("norm")).alias("own"))

    def smoothed(p: Pairs) -> dict[str, np.ndarray]:
        norms = p.own[p.row_a, 0] * p.own[p.row_b, 0]
        return {"sim": np.where(norms == 0, 0.0, p.sum_ab / np.where(norms == 0, 1.0, eps + norms))}

    return co_rated_sums(entries, smoothed, "sim double", own)


def rescale_similarity(sims: DataFrame) -> DataFrame:
    """Map similarities from [-1, 1] onto [0, 1]: ``(sim + 1) / 2``."""
    return sims.select("item_a", "item_b", ((F.col("sim") + 1.0) / 2.0).alias("sim01"))


def symmetrize(sims: DataFrame, sim_col: str = "sim") -> DataFrame:
    """Both directions of every pair as ``(recipe_id, neighbor_id, sim)``.

    ``inline`` of a two-element array reads the pair table once, where a union
    of two projections would scan it twice.
    """
    a, b, s = F.col("item_a"), F.col("item_b"), F.col(sim_col)
    return sims.select(
        F.inline(
            F.array(
                F.struct(a.alias(ITEM), b.alias("neighbor_id"), s.alias("sim")),
                F.struct(b.alias(ITEM), a.alias("neighbor_id"), s.alias("sim")),
            )
        )
    )


def top_neighbours(neighbours: DataFrame, n: int | None, key: str = ITEM,
                   other: str = "neighbor_id", of: DataFrame | None = None) -> DataFrame:
    """The ``n`` most similar neighbours of each key, ranked 1..n; all if ``n`` is None.

    ``of``, a table with the key column, restricts the keys.

    Order is similarity rounded to 9 decimals, descending, then the smaller
    neighbour id.  Filtering ``row_number() <= n`` lets Spark insert a
    per-partition group limit before the shuffle, so a recipe with a huge
    neighbour list sends only ``n`` rows per map task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(F.round("sim", 9).desc(), F.col(other))
    if of is not None:
        neighbours = neighbours.join(of.select(key).distinct(), key, "left_semi")
    return (
        neighbours.withColumn("rank", F.row_number().over(w))
        .filter(F.lit(True) if n is None else F.col("rank") <= n)
        .select(key, F.col("rank").cast("int").alias("rank"), other, "sim")
    )


def all_pairs_cosine(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Centred cosine for every unordered pair of ``items``, 0 when no common rater.

    The output is quadratic in the item set, so ``items`` is a caller-bounded
    list.  Pairs are enumerated without a join: each item, given its dense
    position ``i`` in the set, expands to the positions after it.  Similarities
    come from a self-join restricted to the set's own rating rows, whose norms
    were attached before the restriction.
    """
    from pyspark.sql import Window

    present = items.select(ITEM).distinct().join(ratings.select(ITEM).distinct(), ITEM, "left_semi")
    # The set is bounded by the caller, so one window over it is cheap.
    ranked = present.withColumn("_pos", F.row_number().over(Window.orderBy(ITEM)))
    n = F.max("_pos").over(Window.partitionBy())
    grid = (
        ranked.withColumn("_n", n)
        .select(
            F.col(ITEM).alias("item_a"),
            # sequence() counts down when start > stop, so the last item expands to nothing.
            F.explode(
                F.when(F.col("_pos") < F.col("_n"), F.sequence(F.col("_pos") + 1, F.col("_n")))
            ).alias("_pos"),
        )
        .join(ranked.select(F.col(ITEM).alias("item_b"), "_pos"), "_pos")
        .drop("_pos")
    )
    entries = vector_entries(ratings, centred=True).join(present, ITEM, "left_semi")
    sims = pair_cosine(co_rated_pairs(entries)).select("item_a", "item_b", "sim")
    return grid.join(sims, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", F.coalesce(F.col("sim"), F.lit(0.0)).alias("sim")
    )


def directed_cosine(
    left: DataFrame,
    right: DataFrame,
    by: str,
    key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Cosine from each ``left`` vector to every ``right`` vector sharing a dimension.

    Both inputs are ``(by, key, value, norm)`` rows; the result is
    ``(key, other_id, n_common, sim)`` for ``key != other_id``.  ``right`` is
    the large side: the join on the shared dimension splits its hot
    dimensions (a recipe rated by very many users) across tasks and copies
    the few matching ``left`` rows to each.
    """
    l_ = left.select(by, F.col(key).alias("_k"), F.col("value").alias("_vl"), F.col("norm").alias("_nl"))
    r_ = right.select(by, F.col(key).alias("_o"), F.col("value").alias("_vr"), F.col("norm").alias("_nr"))
    j = salted_join(r_, l_, [by], spread_cols=["_o"], hot_rows=hot_rows).filter(F.col("_k") != F.col("_o"))
    agg = j.groupBy("_k", "_o").agg(
        F.sum(F.col("_vl") * F.col("_vr")).alias("dot"),
        F.count(F.lit(1)).alias("n_common"),
        F.max("_nl").alias("_na"),
        F.max("_nr").alias("_nb"),
    )
    prod = F.col("_na") * F.col("_nb")
    return agg.select(
        F.col("_k").alias(key),
        F.col("_o").alias("other_id"),
        "n_common",
        F.when(prod == 0, F.lit(0.0)).otherwise(F.col("dot") / prod).alias("sim"),
    )


def sparse_cosine_distance(a: DataFrame, b: DataFrame, key: str = USER, dim: str = ITEM,
                           value: str = "rating") -> DataFrame:
    """``1 - cosine`` between each key's vector in ``a`` and its vector in ``b``.

    Keys present in both tables get a row; a zero norm on either side gives
    1.0.  The dot runs over dimensions present in both, the norms over all
    entries of each vector.
    """
    na = a.groupBy(key).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_na"))
    nb = b.groupBy(key).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_nb"))
    dots = (
        a.select(key, dim, F.col(value).alias("_va"))
        .join(b.select(key, dim, F.col(value).alias("_vb")), [key, dim])
        .groupBy(key)
        .agg(F.sum(F.col("_va") * F.col("_vb")).alias("_dot"))
    )
    prod = F.col("_na") * F.col("_nb")
    return (
        na.join(nb, key)
        .join(dots, key, "left")
        .select(
            key,
            F.when(prod == 0, F.lit(1.0))
            .otherwise(1.0 - F.coalesce(F.col("_dot"), F.lit(0.0)) / prod)
            .alias("distance"),
        )
    )
