"""Near-duplicates by SimHash: fingerprints joined through binary tries.

Fingerprints within ``max_bits`` of each other agree in one of ``max_bits + 1``
blocks of bits.  Each fingerprint is therefore dealt out once per block, to the
trie of those that share the block.  A trie joins itself: pairs of nodes go down
together and carry the number of bits in which they differ; a pair over the
budget is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.components import connected_components, join_labels
from tastespark.llm.rows import row_key, without

#: Shingles whose bits are counted at once.
CHUNK = 1 << 16

#: Pairs of trie nodes that go down one level at once.
FRONTIER = 1 << 20


def text_fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text, as an unsigned integer.

    A-Z are lower-cased, words are runs of characters other than the space and
    code points 9 to 13, and shingles are ``shingle`` words joined by a space.
    A shorter text is one shingle.  Without words the fingerprint is zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(found))
    n = len(found) - size + 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(starts[at : min(at + CHUNK, n)].tolist(), ends[at + size - 1 : at + size - 1 + CHUNK].tolist())
        hashes = np.array([digest(line[i:j], 42) for i, j in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprints(text)


def _turn(keys: np.ndarray, by: int) -> np.ndarray:
    """Rotate 64-bit keys to the left."""
    by %= 64
    return keys if not by else (keys << np.uint64(by)) | (keys >> np.uint64(64 - by))


def trie_components(keys: np.ndarray, shared: int, max_bits: int) -> np.ndarray:
    """Smallest linked index of each key.

    ``keys`` are sorted and distinct.  Only keys that agree in their first
    ``shared`` bits are compared; they are linked if they differ in at most
    ``max_bits``, also through others.
    """
    labels = np.arange(len(keys))
    edge = np.flatnonzero(np.diff(keys >> np.uint64(64 - shared))) + 1
    low, high = np.concatenate(([0], edge)), np.concatenate((edge, [len(keys)]))
    many = high - low > 1
    low, high = low[many], high[many]
    waiting = [(shared, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            waiting += [(depth, nodes[:, :half]), (depth, nodes[:, half:])]
            continue
        a0, a1, b0, b1, apart = nodes
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
            labels = join_labels(labels, i[near], j[near])
            a0, a1, b0, b1, apart = nodes[:, ~single]
        if not len(a0):
            continue
        bit = np.uint64(63 - depth)
        one = np.uint64(1)

        def middle(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
            return np.clip(np.searchsorted(keys, ((keys[lo] >> bit) | one) << bit), lo, hi)

        am, bm = middle(a0, a1), middle(b0, b1)
        pairs = [
            np.stack([a0, am, b0, bm, apart]),
            np.stack([am, a1, bm, b1, apart]),
            np.stack([a0, am, bm, b1, apart + 1]),
            np.stack([am, a1, b0, bm, apart + 1])[:, a0 != b0],  # a node with itself has this pair already
        ]
        below = np.concatenate(pairs, axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        alive &= ~((below[0] == below[2]) & (below[1] - below[0] == 1))
        if alive.any():
            waiting.append((depth + 1, below[:, alive]))
    return labels


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits``.

    Each trie reports at most one link per member, to the smallest one that it
    reaches; that keeps every component whole without listing its pairs.
    """
    blocks = max_bits + 1
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    width = [b - a for a, b in zip(cuts, cuts[1:])]
    value = F.col("fingerprint")
    dealt = prints.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(k).alias("block"), value.alias("fingerprint"),
                F.shiftrightunsigned(F.shiftleft(value, cuts[k]), 64 - width[k]).alias("lead"),
            )
            for k in range(blocks)
        ]))
    )
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [x for x in batches if len(x)]
        if not rows:
            return
        block = np.concatenate([x["block"].to_numpy() for x in rows])
        every = np.concatenate([x["fingerprint"].to_numpy() for x in rows]).view(np.uint64)
        for k in range(blocks):
            keys = np.sort(_turn(every[block == k], cuts[k]))
            if len(keys) < 2:
                continue
            root = trie_components(keys, width[k], max_bits)
            moved = np.flatnonzero(root != np.arange(len(keys)))
            back = _turn(keys, 64 - cuts[k]).view(np.int64)
            yield pd.DataFrame({"a": back[moved], "b": back[root[moved]]})

    return dealt.repartition(parts, "block", "lead").select("block", "fingerprint").mapInPandas(link, "a long, b long")


def _with_component(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, a fingerprint that names the component, to rows with a ``fingerprint``."""
    groups = prints.select("fingerprint").distinct()
    reached = connected_components(near_links(groups, max_bits)).withColumnRenamed("node", "fingerprint")
    return prints.join(reached, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_bits`` differing bits; equal fingerprints are linked.  It
    is null only if every id in the component is null.  A null text counts as
    empty, and all texts without words share the fingerprint zero.  Rows that
    repeat each get their row.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    linked = cut_lineage(_with_component(prints, max_bits))
    smallest = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return linked.join(smallest, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: that with the smallest id.

    Null ids come last; among equal ids the text hash decides.  Rows equal in
    id and text are one document and stay or go together.
    """
    prints = cut_lineage(docs.select(*row_key(), fingerprint(F.col("text"), shingle).alias("fingerprint")))
    linked = cut_lineage(_with_component(prints, max_bits))
    place = F.struct(F.col("_id").isNull().alias("none"), F.col("_id"), F.col("_hash"))
    first = linked.groupBy("root").agg(F.min(place).alias("first"))
    return without(docs, linked.join(first, "root").filter(place != F.col("first")).select("_id", "_hash"))
