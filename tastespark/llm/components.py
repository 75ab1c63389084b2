"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links (a, b)``; the root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to the smallest node it sees, then does the same for the
    smaller ones.  The number of steps grows with the logarithm of the longest
    chain.  Links stay distributed, and each step is written to the shared
    folder.  Self-links and repeated links are harmless; nodes without a link
    have no row.
    """
    edges = cut_lineage(_ordered(links))
    mark = _fingerprint(edges)
    while True:
        edges = cut_lineage(_point_smaller(_point_larger(edges)))
        now = _fingerprint(edges)
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _pair(x: str, y: str, first: str = "a", second: str = "b") -> Column:
    return F.struct(F.col(x).alias(first), F.col(y).alias(second))


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(_pair("a", "b", "u", "v"), _pair("b", "a", "u", "v"))))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _ordered(both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _point_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _ordered(edges.join(least, "a").select(F.inline(F.array(_pair("a", "m"), _pair("b", "m")))))


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components that the pairs ``left[i], right[i]`` connect.

    ``labels`` holds the smallest member of each element's component and is
    returned in that form.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels = up
