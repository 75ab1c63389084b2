"""Recipe pairs with a common rater, worked out block by block.

Users with many ratings make far more pairs than there are ratings, so pairs are
never shuffled to be added up.  Recipes are dealt into blocks, and each two blocks
make a cell.  A task gets the ratings of a cell's recipes, meets them on the user,
and gives back finished sums.  Ratings are copied once per block, and the number of
blocks grows with the ratings so that a cell always fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.operators.ratings import ITEM, USER

#: Ratings of a block at most, on average, and the fewest that are worth a block.
BLOCK_RATINGS, LEAST_RATINGS = 2_000_000, 20_000
#: Pairs of ratings that a task holds at once, unless one recipe has more.
TERMS = 1 << 21


@dataclass
class Pairs:
    """Recipe pairs (``item_a < item_b``) with sums over their common raters.

    ``own`` has a row of numbers for each recipe; a pair's are at ``row_a`` and ``row_b``.
    """

    item_a: np.ndarray
    item_b: np.ndarray
    common: np.ndarray
    sum_a: np.ndarray
    sum_b: np.ndarray
    sum_ab: np.ndarray
    own: np.ndarray | None
    row_a: np.ndarray | None
    row_b: np.ndarray | None


def count_blocks(ratings: DataFrame) -> int:
    """Blocks that keep every core busy and every cell small."""
    n = ratings.count()
    busy = math.ceil(math.sqrt(4 * ratings.sparkSession.sparkContext.defaultParallelism))
    return max(1, min(busy, math.ceil(n / LEAST_RATINGS)), math.ceil(n / BLOCK_RATINGS))


def _block(item: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(item).cast("long")), F.lit(blocks)).cast("int")


def _cell(own: Column, other: Column, blocks: int) -> Column:
    return F.when(own <= other, own * blocks + other).otherwise(other * blocks + own)


def _in_cells(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row once for every cell of its recipe; ``side`` is -1 or 1, and 0 where a block meets itself."""
    own = F.col("own")
    cells = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda other: F.struct(
        _cell(own, other, blocks).alias("cell"), F.signum(own - other).cast("byte").alias("side")
    ))
    return rows.withColumn("own", _block(ITEM, blocks)).select(F.inline(cells), *rows.columns)


def _meet(user: np.ndarray, item: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a cell that share a user, paired; all pairs of a left recipe come together."""
    left, right = np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)
    left, right = left[np.argsort(item[left], kind="stable")], right[np.argsort(user[right], kind="stable")]
    if not len(left) or not len(right):
        return
    first, stop = (np.searchsorted(user[right], user[left], s) for s in ("left", "right"))
    n = stop - first
    last = np.append(np.flatnonzero(np.diff(item[left])), len(left) - 1)
    ends = last[np.append(np.diff(np.cumsum(n)[last] // TERMS) > 0, True)] + 1
    for low, high in zip([0, *ends[:-1].tolist()], ends.tolist()):
        k = n[low:high]
        place = np.arange(k.sum()) + np.repeat(first[low:high] - np.cumsum(k) + k, k)
        l_, r_ = np.repeat(left[low:high], k), right[place]
        apart = (side[l_] != 0) | (item[l_] < item[r_])
        yield l_[apart], r_[apart]


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def co_rated_sums(ratings: DataFrame, finish: Callable[[Pairs], dict[str, np.ndarray]], schema: str,
                  own: DataFrame | None = None, kind: str = "double") -> DataFrame:
    """What ``finish`` makes of every pair of recipes with a common rater.

    ``ratings`` holds ``(user_id, recipe_id, value)``; users may have names for ids.
    ``own (recipe_id, own)``
    may hold an array of numbers of type ``kind`` for every recipe.
    """
    blocks = count_blocks(ratings)
    known = ratings.filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    rows = known.select(
        USER, F.col(ITEM).cast("long").alias(ITEM), F.col("value").cast("double").alias("value"),
        F.lit(None).cast(f"array<{kind}>").alias("own_numbers"),
    )
    has_own = own is not None
    if has_own:
        none = F.lit(None)
        rows = rows.unionAll(own.select(none, F.col(ITEM).cast("long"), none.cast("double"), F.col("own").cast(f"array<{kind}>")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        numbers = table.filter(table["own_numbers"].is_valid())
        table = table.filter(table["own_numbers"].is_null())
        side, user, item, value = (_column(table, c) for c in ("side", USER, ITEM, "value"))
        if user.dtype == object:
            user = np.unique(user, return_inverse=True)[1]
        matrix = None
        if has_own and len(table):
            names = _column(numbers, ITEM)
            matrix = numbers["own_numbers"].combine_chunks().flatten().to_numpy().reshape(len(names), -1)
            order = np.argsort(names)
            names, matrix = names[order], matrix[order]
        ids, index = np.unique(item, return_inverse=True)
        for l_, r_ in _meet(user, item, side):
            if not len(l_):
                continue
            swap = item[l_] > item[r_]
            a, b = np.where(swap, r_, l_), np.where(swap, l_, r_)
            key = index[a] * len(ids) + index[b]
            order = np.argsort(key, kind="stable")
            key, x, y = key[order], value[a][order], value[b][order]
            at = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            item_a, item_b = (ids[i] for i in np.divmod(key[at], len(ids)))
            places = (np.searchsorted(names, i) if has_own else None for i in (item_a, item_b))
            # Adding 0 makes a negative zero positive, as in any sum that begins at 0.
            sums = (np.add.reduceat(v, at) + 0.0 for v in (x, y, x * y))
            pairs = Pairs(item_a, item_b, np.diff(np.append(at, len(key))), *sums, matrix, *places)
            yield pa.RecordBatch.from_pydict({"item_a": item_a, "item_b": item_b, **finish(pairs)})

    return _in_cells(rows, blocks).groupBy("cell").applyInArrow(add, f"item_a long, item_b long, {schema}")


def rated_terms(sims: DataFrame, history: DataFrame) -> DataFrame:
    """``user_id, recipe_id, num, den``: sums that predict each rating from the user's others.

    ``sims`` holds ``(item_a, item_b, sim)`` once for each pair.  A rating has a
    row for every cell that adds to it.
    """
    blocks = count_blocks(history)
    known = history.filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    none = F.lit(None).cast("long")
    rated = _in_cells(known.select(F.col(USER).cast("long").alias(USER), F.col(ITEM).cast("long").alias(ITEM), F.col("rating").cast("double").alias("value")), blocks)
    a, b = _block("item_a", blocks), _block("item_b", blocks)
    first, second = (F.when(a <= b, F.col(x)).otherwise(F.col(y)) for x, y in (("item_a", "item_b"), ("item_b", "item_a")))
    looked_up = sims.select(
        _cell(a, b, blocks).alias("cell"), F.lit(None).cast("byte").alias("side"), none.alias(USER),
        first.cast("long").alias(ITEM), F.col("sim").alias("value"), second.cast("long").alias("second"),
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        found, table = table.filter(table["side"].is_null()), table.filter(table["side"].is_valid())
        if not len(found) or not len(table):
            return
        side, user, item, rating = (_column(table, c) for c in ("side", USER, ITEM, "value"))
        ids, index = np.unique(item, return_inverse=True)
        one, two, sim = (_column(found, c) for c in (ITEM, "second", "value"))
        here = np.isin(one, ids) & np.isin(two, ids)
        keys, sim = np.searchsorted(ids, one[here]) * len(ids) + np.searchsorted(ids, two[here]), sim[here]
        if not len(keys):
            return
        order = np.argsort(keys)
        keys, sim = keys[order], sim[order]
        num, den = np.zeros(len(item)), np.zeros(len(item))
        for l_, r_ in _meet(user, item, side):
            key = index[l_] * len(ids) + index[r_]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            l_, r_, weight = l_[hit], r_[hit], sim[at[hit]]
            for mine, other in ((l_, r_), (r_, l_)):
                num += np.bincount(mine, weight * rating[other], len(item))
                den += np.bincount(mine, weight, len(item))
        some = np.flatnonzero(den)
        yield pa.RecordBatch.from_pydict({USER: user[some], ITEM: item[some], "num": num[some], "den": den[some]})

    rows = rated.withColumn("second", none).unionAll(looked_up)
    return rows.groupBy("cell").applyInArrow(add, f"{USER} long, {ITEM} long, num double, den double")


def cosine_terms(units: DataFrame, min_sim: float) -> DataFrame:
    """The rows of :func:`rated_terms` for the cosines of all pairs, used where their raters meet.

    ``units`` holds ``(user_id, recipe_id, value, rating)``, with the recipe's unit
    vector in ``value``.  Neither pairs nor their cosines are shuffled, and ratings only once.
    """
    known = units.filter(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    rows = known.select(
        F.col(USER).cast("long").alias(USER), F.col(ITEM).cast("long").alias(ITEM), F.col("value").cast("double").alias("value"),
        F.col("rating").cast("double").alias("rating"),
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        side, user, item, value, rating = (_column(table, c) for c in ("side", USER, ITEM, "value", "rating"))
        ids, index = np.unique(item, return_inverse=True)
        num, den = np.zeros(len(item)), np.zeros(len(item))
        for l_, r_ in _meet(user, item, side):
            if not len(l_):
                continue
            key = index[l_] * len(ids) + index[r_]
            order = np.argsort(key, kind="stable")
            key, l_, r_ = key[order], l_[order], r_[order]
            at = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            weight = np.repeat(np.add.reduceat(value[l_] * value[r_], at), np.diff(np.append(at, len(key))))
            near = weight > min_sim
            l_, r_, weight = l_[near], r_[near], weight[near]
            for mine, other in ((l_, r_), (r_, l_)):
                num += np.bincount(mine, weight * rating[other], len(item))
                den += np.bincount(mine, weight, len(item))
        some = np.flatnonzero(den)
        yield pa.RecordBatch.from_pydict({USER: user[some], ITEM: item[some], "num": num[some], "den": den[some]})

    return _in_cells(rows, count_blocks(units)).groupBy("cell").applyInArrow(add, f"{USER} long, {ITEM} long, num double, den double")
