"""Locality-sensitive hashing jobs: signatures, buckets, candidates, sweeps.

Defaults follow the published setting: 20 planes, 1 band, seed 42.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.operators import evaluate as ev
from tastespark.operators import lsh
from tastespark.operators import predict as pr
from tastespark.operators import profiles as pf
from tastespark.operators import ratings as rt
from tastespark.operators.pair_blocks import Pairs, co_rated_sums
from tastespark.operators.ratings import ITEM, USER
from tastespark.operators.similarity import co_rated_pairs, item_cosine, pair_cosine, vector_entries
from tastespark.operators.skew import salted_join
from tastespark.plans.common import indexed_line_ratings, nutrition, ratings

PLANE_COUNTS = (5, 10, 15, 20, 25, 30)
BAND_COUNTS = (1, 2, 4)
SKETCH_WORDS = 16
#: Recipes, and ratings, whose planes a task adds up at once.
SKETCHED = 4096
#: Words of 64 bits that mark who rated a recipe.
RATER_WORDS = 8


def _packed(entries: DataFrame, n_planes: int, seed: int) -> DataFrame:
    sigs = lsh.item_signatures(entries, n_planes, seed, value="value", item=ITEM, dim=USER)
    return lsh.pack_signatures(sigs)


def _raw_entries(r: DataFrame) -> DataFrame:
    return vector_entries(r, centred=False)


def hyperplane_weights(spark: SparkSession, data_dir: str, n_planes: int = 20, seed: int = 42) -> DataFrame:
    """Seeded +-1 weight of every plane on every rating user."""
    return lsh.hyperplane_weights(ratings(spark, data_dir), n_planes, seed).select(
        F.col("plane").cast("int").alias("plane"), USER, "weight"
    )


def item_signatures(spark: SparkSession, data_dir: str, n_planes: int = 20, seed: int = 42) -> DataFrame:
    """Three-valued signature of every recipe's raw rating vector."""
    sigs = lsh.item_signatures(ratings(spark, data_dir), n_planes, seed)
    return sigs.select(ITEM, F.col("plane").cast("int").alias("plane"), "sign")


def band_buckets(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                 seed: int = 42) -> DataFrame:
    """Each recipe's signature split into bands of signs."""
    lsh.band_layout(n_planes, n_bands)
    packed = _packed(_raw_entries(ratings(spark, data_dir)), n_planes, seed)
    return lsh.band_buckets(packed, n_planes, n_bands)


def lsh_candidate_pairs(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                        seed: int = 42) -> DataFrame:
    """Recipe pairs sharing a bucket in at least one band, with the band count."""
    lsh.band_layout(n_planes, n_bands)
    packed = _packed(_raw_entries(ratings(spark, data_dir)), n_planes, seed)
    return lsh.lsh_candidates(packed, n_planes, n_bands)


def pruned_cosine(r: DataFrame, centred: bool, n_planes: int, n_bands: int, seed: int,
                  eps: float | None = None, signs_from_centred: bool | None = None) -> DataFrame:
    """Cosine of co-rated pairs that are LSH candidates.

    Ratings are joined on user, band and bucket, so recipes that share no band
    never form a pair.  A pair that shares several counts at the first of them.
    Norms are over all of a recipe's ratings.
    """
    entries = vector_entries(r, centred)
    sig_entries = entries if signs_from_centred in (None, centred) else vector_entries(r, signs_from_centred)
    packed = _packed(sig_entries, n_planes, seed)
    _, nb = lsh.band_layout(n_planes, n_bands)
    codes = packed.select(ITEM, lsh.band_codes(F.col("signs"), n_planes, n_bands).alias("codes"))
    dealt = entries.join(codes, ITEM).select("*", F.posexplode("codes").alias("band", "code"))
    cells = dealt.withColumn("cell", F.struct(USER, "band", "code"))
    if nb == 1:
        pairs = co_rated_pairs(cells, by="cell")
    else:
        pairs = co_rated_pairs(cells, by="cell", cols=("value", "norm", "codes"))
        pairs = pairs.filter(lsh.first_band_match(F.col("codes_a"), F.col("codes_b"), nb) == F.col("cell.band"))
    return pair_cosine(pairs, eps).select("item_a", "item_b", "sim")


def candidate_item_cosine(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                          seed: int = 42) -> DataFrame:
    """Exact raw cosine of the candidate pairs that share a rater."""
    lsh.band_layout(n_planes, n_bands)
    return pruned_cosine(ratings(spark, data_dir), False, n_planes, n_bands, seed)


def lsh_candidate_first_cosine(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                               seed: int = 42) -> DataFrame:
    """The same rows as ``candidate_item_cosine``, scored from the list of candidate pairs.

    Shows what listing the candidates first costs against pruning co-rated
    pairs.  Each pair starts from the recipe with fewer ratings, so a popular
    recipe's ratings are looked up and never copied to all its candidates.  Most
    candidates share no rater; nearly all of those are told by bits that mark each
    recipe's raters, and go no further than the task that lists them.
    """
    lsh.band_layout(n_planes, n_bands)
    entries = cut_lineage(_raw_entries(ratings(spark, data_dir)))
    packed = _packed(entries, n_planes, seed)
    marks = [f"raters{w}" for w in range(RATER_WORDS)]
    place = F.pmod(F.xxhash64(USER), F.lit(64 * RATER_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)))
    sizes = entries.groupBy(ITEM).agg(
        F.count("value").alias("n"),
        *[F.bit_or(F.when(F.floor(place / 64) == w, bit).otherwise(F.lit(0).cast("bigint"))).alias(m) for w, m in enumerate(marks)],
    )
    named = packed.join(sizes, ITEM).select(F.struct("n", ITEM).alias("item"), "signs", *marks)
    met = reduce(Column.__or__, [F.col(f"{m}_a").bitwiseAND(F.col(f"{m}_b")) != 0 for m in marks])
    pairs = lsh.lsh_candidates(named, n_planes, n_bands, item="item", carry=marks).filter(met).select(
        F.col(f"item_a.{ITEM}").alias("rare"), F.col(f"item_b.{ITEM}").alias("other")
    )
    left = entries.select(USER, F.col(ITEM).alias("rare"), F.col("value").alias("value_a"), F.col("norm").alias("norm_a"))
    right = entries.select(USER, F.col(ITEM).alias("other"), F.col("value").alias("value_b"), F.col("norm").alias("norm_b"))
    shared = salted_join(pairs, left, ["rare"], spread_cols=["other"]).join(right, [USER, "other"])
    ordered = shared.withColumn("item_a", F.least("rare", "other")).withColumn("item_b", F.greatest("rare", "other"))
    return pair_cosine(ordered).select("item_a", "item_b", "sim")


def profile_candidate_counts(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                             seed: int = 42) -> DataFrame:
    """Per user and content profile: how many pairs of the user's recipes pruning leaves to compare."""
    lsh.band_layout(n_planes, n_bands)
    r = indexed_line_ratings(spark, data_dir, ITEM)
    profiles = {
        "date": (pf.date_vectors(r), ["rating", "date"]),
        "nutrition": (pf.nutrition_vectors(r, nutrition(spark, data_dir)), ["rating", *pf.FEATURE_DIMS]),
    }
    signed = [
        vectors.select(USER, F.lit(name).alias("profile"), lsh.vector_signs(F.col("vec"), dims, n_planes, seed).alias("signs"))
        for name, (vectors, dims) in profiles.items()
    ]
    return lsh.candidate_counts_within(reduce(DataFrame.unionByName, signed), [USER, "profile"], n_planes, n_bands).withColumnRenamed(
        "n_items", "n_recipes"
    )


def signature_similarity(spark: SparkSession, data_dir: str, n_planes: int = 20, n_bands: int = 1,
                         seed: int = 42) -> DataFrame:
    """Cosine of the two sign signatures of every candidate pair."""
    lsh.band_layout(n_planes, n_bands)
    packed = _packed(_raw_entries(ratings(spark, data_dir)), n_planes, seed)
    masks = lsh.sign_masks(F.col("signs"), n_planes)
    masked = packed.select(ITEM, "signs", *masks)
    pairs = lsh.lsh_candidates(masked, n_planes, n_bands, carry=masked.columns[2:])
    return pairs.select("item_a", "item_b", lsh.masks_cosine(n_planes).alias("sig_sim"))


def _with_masks(pairs: DataFrame, packed: DataFrame, n_planes: int) -> DataFrame:
    """``pairs`` with both recipes' sign masks, suffixed ``_a`` and ``_b``."""
    for side in "ab":
        masks = lsh.sign_masks(F.col("signs"), n_planes, f"_{side}")
        pairs = pairs.join(packed.select(F.col(ITEM).alias(f"item_{side}"), *masks), f"item_{side}")
    return pairs


def _corated_with_masks(r: DataFrame, max_planes: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Raw cosine of every co-rated pair with both recipes' sign masks, and the packed signatures.

    The pair table is aggregated first; the masks are computed once per recipe
    and attached afterwards by two lookups on the recipe.
    """
    entries = _raw_entries(r)
    packed = _packed(entries, max_planes, seed)
    return _with_masks(item_cosine(r, centred=False), packed, max_planes), packed


def _setting_sums(pairs: DataFrame, settings: Sequence[tuple[int, int]], with_errors: bool) -> DataFrame:
    """Per setting: matched co-rated pairs (and signature-vs-exact error sums).

    One aggregation with a column per setting, unpivoted afterwards, so each
    pair row is read once whatever the number of settings.
    """
    aggs = []
    for k, (p, b) in enumerate(settings):
        m = lsh.masks_match(p, b)
        aggs.append(F.sum(m.cast("bigint")).alias(f"n{k}"))
        if with_errors:
            e = lsh.masks_cosine(p) - F.col("sim")
            aggs.append(F.sum(F.when(m, e * e)).alias(f"se{k}"))
            aggs.append(F.sum(F.when(m, F.abs(e))).alias(f"ae{k}"))
    wide = pairs.agg(*aggs)
    per = [
        F.struct(
            F.lit(p).alias("n_planes"),
            F.lit(b).alias("n_bands"),
            F.coalesce(F.col(f"n{k}"), F.lit(0)).alias("n_matched"),
            *([F.col(f"se{k}").alias("se"), F.col(f"ae{k}").alias("ae")] if with_errors else []),
        )
        for k, (p, b) in enumerate(settings)
    ]
    return wide.select(F.explode(F.array(*per)).alias("_s")).select("_s.*")


def lsh_parameter_sweep(spark: SparkSession, data_dir: str, plane_counts: Sequence[int] = PLANE_COUNTS,
                        band_counts: Sequence[int] = BAND_COUNTS, seed: int = 42) -> DataFrame:
    """Candidate, band-match and co-rated candidate counts for every (planes, bands)."""
    settings = [(p, b) for p in plane_counts for b in band_counts if b <= p]
    r = ratings(spark, data_dir)
    corated, packed = _corated_with_masks(r, max(plane_counts), seed)
    counts = lsh.candidate_counts(packed, settings)
    matched = _setting_sums(corated, settings, with_errors=False).withColumnRenamed("n_matched", "n_corated")
    return counts.join(matched, ["n_planes", "n_bands"], "left").select(
        F.col("n_planes").cast("int"),
        F.col("n_bands").cast("int"),
        "n_candidates",
        "n_band_matches",
        F.coalesce(F.col("n_corated"), F.lit(0)).cast("bigint").alias("n_corated"),
    )


def signature_error_curve(spark: SparkSession, data_dir: str, plane_counts: Sequence[int] = PLANE_COUNTS,
                          n_bands: int = 1, seed: int = 42) -> DataFrame:
    """Per plane count: candidates, and signature-vs-exact cosine error on co-rated candidates."""
    settings = [(p, n_bands) for p in plane_counts]
    for p, b in settings:
        lsh.band_layout(p, b)
    r = ratings(spark, data_dir)
    corated, packed = _corated_with_masks(r, max(plane_counts), seed)
    counts = lsh.candidate_counts(packed, settings)
    sums = _setting_sums(corated, settings, with_errors=True)
    n = F.col("n_matched")
    errs = sums.select(
        "n_planes",
        n.alias("n_pairs"),
        F.when(n > 0, F.sqrt(F.col("se") / n)).alias("rmse"),
        F.when(n > 0, F.col("ae") / n).alias("mae"),
    )
    return counts.join(errs, "n_planes", "left").select(
        F.col("n_planes").cast("int"),
        "n_candidates",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        "rmse",
        "mae",
    )


def lsh_error_by_planes(spark: SparkSession, data_dir: str, plane_counts: Sequence[int] = PLANE_COUNTS,
                        n_bands: int = 1, seed: int = 42, users: DataFrame | None = None) -> DataFrame:
    """Overall in-sample error of LSH-pruned predictions for each plane count.

    All plane counts share one co-rated pair table and one prediction pass,
    keyed by the plane count.
    """
    settings = [(p, n_bands) for p in plane_counts]
    for p, b in settings:
        lsh.band_layout(p, b)
    r = ratings(spark, data_dir)
    corated, _ = _corated_with_masks(r, max(plane_counts), seed)
    planes = F.array(*[F.when(lsh.masks_match(p, b), F.lit(p)) for p, b in settings])
    sims = corated.select("item_a", "item_b", "sim", F.explode(planes).alias("n_planes")).filter(
        F.col("n_planes").isNotNull()
    )
    hist = rt.user_history(r, users)
    preds = pr.predict_rated(sims, hist, by=("n_planes",))
    diff = F.col("prediction") - F.col("rating")
    per_p = (
        preds.join(hist, [USER, ITEM])
        .groupBy("n_planes")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(diff * diff)).alias("rmse"),
            F.avg(F.abs(diff)).alias("mae"),
        )
    )
    grid = spark.createDataFrame([(int(p),) for p in plane_counts], "n_planes int")
    return grid.join(per_p, "n_planes", "left").select(
        F.col("n_planes").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "rmse",
        "mae",
    )


def _candidate_total(entries: DataFrame, n_planes: int, n_bands: int, seed: int) -> int:
    packed = _packed(entries, n_planes, seed)
    row = lsh.candidate_counts(packed, [(n_planes, n_bands)]).first()
    return int(row["n_candidates"]) if row is not None else 0


def _lsh_user_evaluation(r: DataFrame, users: DataFrame | None, centred: bool, n_planes: int,
                         n_bands: int, seed: int) -> DataFrame:
    lsh.band_layout(n_planes, n_bands)
    sims = pruned_cosine(r, centred, n_planes, n_bands, seed)
    hist = rt.user_history(r, users)
    errors = ev.prediction_errors(pr.predict_rated(sims, hist), hist)
    rated = hist.groupBy(USER).agg(F.count(F.lit(1)).alias("n_rated"))
    n_cand = _candidate_total(vector_entries(r, centred), n_planes, n_bands, seed)
    return ev.user_summary(rt.target_users(r, users), rated, errors, extra={"n_candidates": n_cand})


def lsh_rated_evaluation(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                         n_planes: int = 20, n_bands: int = 1, seed: int = 42) -> DataFrame:
    """The LSH job on the indexed export: counts and in-sample errors per user."""
    r = indexed_line_ratings(spark, data_dir, "recipe_index")
    return _lsh_user_evaluation(r, users, False, n_planes, n_bands, seed)


def lsh_centred_user_evaluation(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                                n_planes: int = 20, n_bands: int = 1, seed: int = 42) -> DataFrame:
    """LSH on centred ratings: counts and in-sample errors per user."""
    return _lsh_user_evaluation(ratings(spark, data_dir), users, True, n_planes, n_bands, seed)


def lsh_recommend_top_five(spark: SparkSession, data_dir: str, users: DataFrame | None = None,
                           n_planes: int = 20, n_bands: int = 1, seed: int = 42, n: int = 5) -> DataFrame:
    """Top-n recommendations from centred cosine on LSH candidate pairs only."""
    lsh.band_layout(n_planes, n_bands)
    r = ratings(spark, data_dir)
    sims = pruned_cosine(r, True, n_planes, n_bands, seed)
    return pr.recommend_top_n(pr.predict_unrated(sims, rt.user_history(r, users), n=n), n)


def sign_sketches(entries: DataFrame, words: int, seed: int) -> DataFrame:
    """``(recipe_id, own)``: the sides of random hyperplanes a recipe lies on.

    ``own`` is 1, or 0 for a recipe whose ratings are all 0, and then ``words``
    words of 63 planes each.  The weight of a plane on a user is the number of ones
    in a seeded 64-bit hash, less its mean and with a fraction that breaks ties:
    nearly a normal distribution, as sparse vectors need (with weights of +-1, a
    recipe's highest rating alone would decide most signs).  All planes of a recipe
    are added up in one task, so only the ratings are shuffled.
    """
    n = words * lsh.WORD_PLANES
    planes = np.random.default_rng(seed).integers(1, 1 << 63, n, np.uint64)
    powers = np.left_shift(np.int64(1), np.arange(lsh.WORD_PLANES))
    odd = np.uint64(0x9E3779B97F4A7C15)

    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * odd
        return x ^ (x >> np.uint64(29))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([(ITEM, "ascending"), (USER, "ascending")])
        item, user, value = (table[c].to_numpy() for c in (ITEM, USER, "value"))
        user = mixed(user.astype(np.uint64) * odd)
        starts = np.flatnonzero(np.append(True, item[1:] != item[:-1]))
        for low in range(0, len(starts), SKETCHED):
            first = starts[low : low + SKETCHED]
            stop = starts[low + SKETCHED] if low + SKETCHED < len(starts) else len(item)
            sums, rated = np.zeros((len(first), n)), np.maximum.reduceat(value[first[0] : stop] != 0, first - first[0])
            for row in range(first[0], stop, SKETCHED):
                end = min(row + SKETCHED, stop)
                i, j = np.searchsorted(first, row, "right") - 1, np.searchsorted(first, end)
                cuts = np.maximum(first[i:j], row) - row
                for k in range(0, n, lsh.WORD_PLANES):
                    part = slice(k, k + lsh.WORD_PLANES)
                    h = mixed(user[row:end, None] ^ planes[part])
                    weight = np.bitwise_count(h) - 32.5 + (h >> np.uint64(11)) * 2.0**-53
                    sums[i:j, part] += np.add.reduceat(weight * value[row:end, None], cuts, axis=0)
            signs = ((sums > 0).reshape(len(first), words, -1) * powers).sum(axis=2)
            own = np.column_stack((rated.astype(np.int64), signs))
            yield pa.RecordBatch.from_pydict({ITEM: item[first], "own": pa.array(list(own), pa.list_(pa.int64()))})

    tasks = 4 * entries.sparkSession.sparkContext.defaultParallelism
    return entries.select(ITEM, USER, "value").groupBy(F.pmod(F.xxhash64(ITEM), F.lit(tasks))).applyInArrow(sketch, f"{ITEM} long, own array<long>")


def approximate_item_cosine(spark: SparkSession, data_dir: str, words: int = SKETCH_WORDS,
                            seed: int = 42) -> DataFrame:
    """Sketch estimate of the raw cosine of every co-rated pair.

    The share of random hyperplanes that part two recipes is their angle over
    pi; with ``63 * words`` planes the cosine's standard error is at most
    ``pi / 2 / sqrt(63 * words)``, 0.05 by default.  A recipe whose ratings are
    all 0 has cosine 0 with any other.
    """
    entries = _raw_entries(ratings(spark, data_dir))

    def estimate(p: Pairs) -> dict[str, np.ndarray]:
        apart = sum(np.bitwise_count(p.own[p.row_a, w] ^ p.own[p.row_b, w]).astype(np.int64) for w in range(1, words + 1))
        rated = p.own[p.row_a, 0] & p.own[p.row_b, 0]
        return {"est_sim": np.where(rated == 1, np.cos(apart * (math.pi / (words * lsh.WORD_PLANES))), 0.0)}

    return co_rated_sums(entries, estimate, "est_sim double", sign_sketches(entries, words, seed), "bigint")
