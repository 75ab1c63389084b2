"""Near-duplicates by exact Jaccard similarity of word shingles, joined on rare prefixes.

The shingles of all texts have one order, rarest first.  Two texts that are
similar enough have a first common shingle, and it lies near the front of both.
So only those prefixes are joined, and a pair is dropped where the lengths, the
positions of the common shingle or the shingles after it rule it out.  What is
left is verified on the whole sets, once for each pair.

Three steps keep the work in proportion to the corpus:

* Most texts resemble no other.  They are found first, from a part of their
  shingles: too many of these occur in no other text.
* Texts with equal sets are one node of the join.
* In a large group of near copies each text is first compared with one hub for
  each shared shingle.  Later comparisons are only made between texts that are
  not connected yet, so a group does not cost the square of its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.components import connected_components
from tastespark.llm.rows import BROADCAST_ROWS, row_key

#: Classes into which the shingles after a common one are counted, for the suffix filter.
CLASSES = 8

#: Comparisons for each prefix row that the last join may make; above it, hubs go on.
FEW = 4


#: Documents whose shingles are held at once.
DOCUMENTS = 500


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS):
            yield batch.iloc[at : at + DOCUMENTS]


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``size`` words.

    A-Z are lower-cased; words are runs of characters other than the space and
    code points 9 to 13.  With fewer words the whole sequence is one shingle;
    without words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(size, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[i:j]) for i, j in zip(starts.tolist(), ends[last:].tolist())]
    return np.unique(np.array(hashes, np.uint64).view(np.int64))


def _outlines(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: set size, a 128-bit digest of the set and its hashes in one range.

    The range is the same for all documents.  ``low`` holds about half as many
    hashes again as may be missing in a similar text.
    """
    share = min(1.0, 1.5 * (100 - percent) / 100)
    top = int(share * 2**64) - 2**63

    def outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            found = [shingle_set(t, size) for t in batch["text"]]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in found), np.int64).reshape(-1, 2)
            low = [s if share == 1 else s[: np.searchsorted(s, top)] for s in found]
            yield batch.drop(columns="text").assign(n=[len(s) for s in found], d1=digests[:, 0], d2=digests[:, 1], low=low)

    rows = docs.select("doc_id", *row_key(), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    made = rows.mapInPandas(outline, f"doc_id {kind}, _id {kind}, _hash long, n long, d1 long, d2 long, low array<long>")
    return cut_lineage(made.withColumn("row", F.monotonically_increasing_id()))


def _with_possible_partner(outlines: DataFrame, percent: int) -> DataFrame:
    """``node, _id, _hash, n`` of one document for each set that may have a similar one.

    A hash that no other set holds is lonely.  A similar set holds all but a few
    hashes of this one, so more lonely hashes than that rule every partner out.
    """
    value = F.col("value")
    spread = outlines.select("d1", "d2", F.explode("low").alias("value"))
    lonely = (
        spread.groupBy("value").agg(F.min("d1").alias("d1"), F.max("d1").alias("other"))
        .filter("d1 = other").groupBy("d1").agg(F.count(value).alias("lonely"))
    )
    sets = outlines.filter("n > 0").groupBy("d1", "d2").agg(F.min(F.struct("row", "_id", "_hash", "n")).alias("it"))
    allowed = F.floor(F.col("it.n") * (100 - percent) / 100)
    return (
        sets.join(lonely, "d1", "left").filter(F.coalesce("lonely", F.lit(0)) <= allowed)
        .select(F.col("it.row").alias("node"), "it._id", "it._hash", "it.n")
    )


def _rare_first(docs: DataFrame, keys: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, n, shared``: the hashes that other nodes have too, rarest first.

    Frequencies are counted over all ``keys``.  Hashes of one node alone come
    before the others in the order; their number is ``n - size(shared)``.
    Nodes that share too little to have a similar one are left out.
    """
    listed = keys.select("node", F.col("_id").alias("_key_id"), F.col("_hash").alias("_key_hash"))
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    same = F.col("_id").eqNullSafe(F.col("_key_id")) & (F.col("_hash") == F.col("_key_hash"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            yield pd.DataFrame({"node": batch["node"], "found": [shingle_set(t, size) for t in batch["text"]]})

    texts = docs.select(*row_key(), "text").join(listed, same).select("node", "text").mapInPandas(hashes, "node long, found array<long>")
    spread = cut_lineage(texts).select("node", F.explode("found").alias("value"))
    common = spread.groupBy("value").agg(F.count("node").alias("df")).filter("df > 1")
    # A row that is there twice gives its hashes twice; the set takes them once.
    ordered = F.sort_array(F.collect_set(F.struct("df", "value")))["value"]
    shared = spread.join(common, "value").groupBy("node").agg(ordered.alias("shared"))
    return cut_lineage(keys.select("node", "n").join(shared, "node").filter(100 * F.size("shared") >= percent * F.col("n")))


def _prefix_rows(sets: DataFrame, percent: int) -> DataFrame:
    """``value, node, n, place, after, short``: the prefix that a similar set must share.

    ``after`` counts the later shared hashes by class.  ``short`` marks the part
    that is enough where the partner has at least as many hashes.
    """

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for node, n, shared in batch.itertuples(index=False):
                alone = n - len(shared)
                reach = n - -(-percent * n // 100) + 1 - alone
                if reach <= 0:
                    continue
                counts = np.eye(CLASSES, dtype=np.int32)[shared % CLASSES]
                after = counts.sum(axis=0) - counts[:reach].cumsum(axis=0)
                place = alone + np.arange(len(after))
                short = place <= n - -(-2 * percent * n // (100 + percent))
                made.append(pd.DataFrame({"value": shared[:reach], "node": node, "n": n, "place": place, "after": list(after), "short": short}))
            if made:
                yield pd.concat(made)

    schema = "value long, node long, n long, place long, after array<int>, short boolean"
    return cut_lineage(sets.select("node", "n", "shared").mapInPandas(prefixes, schema))


def _enough(common: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``other_n`` hashes with so many in common are similar enough."""
    return (100 + percent) * common >= percent * (F.col("n") + F.col("other_n"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``node, other`` whose sets are similar enough."""
    second = sets.select(F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("shared").alias("other_shared"))
    common = F.size(F.array_intersect("shared", "other_shared"))
    return pairs.join(sets, "node").join(second, "other").filter(_enough(common, percent)).select("node", "other")


def _hub_pairs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each node with one other node, the hub, for each of its prefix hashes and lengths."""
    step = F.floor(F.log("n") / float(np.log(100 / percent))) if percent < 100 else F.col("n")
    ranked = rows.withColumn("step", step)
    hub = F.min(F.struct(F.xxhash64("group", F.lit(turn)), F.xxhash64("node", F.lit(turn)), "node", "n", "group"))
    hubs = ranked.groupBy("value", "step").agg(hub.alias("hub"))
    near = ranked.join(hubs, ["value", "step"]).filter(F.col("group") != F.col("hub.group"))
    return near.select(F.least("node", "hub.node").alias("node"), F.greatest("node", "hub.node").alias("other")).distinct()


def _crossing_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes in different groups that the prefix, length, position and suffix filters leave."""
    first = rows.filter("short").select(
        "value", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"),
        F.col("after").alias("other_after"), F.col("group").alias("other_group"),
    )
    longer = F.struct("n", "node") > F.struct(F.col("other_n").alias("n"), F.col("other").alias("node"))
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    suffix = sum((F.least(F.col("after")[i], F.col("other_after")[i]) for i in range(1, CLASSES)), F.least(F.col("after")[0], F.col("other_after")[0]))
    near = (
        (F.col("group") != F.col("other_group")) & longer & (100 * F.col("other_n") >= percent * F.col("n"))
        & _enough(left, percent) & _enough(1 + suffix, percent)
    )
    found = rows.join(first, (rows["value"] == first["value"]) & near)
    return found.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def _comparisons(rows: DataFrame) -> int:
    """How many pairs of prefix rows share a hash and lie in different groups."""
    inside = rows.groupBy("value", "group").agg(F.count("node").cast("double").alias("c"))
    whole = inside.groupBy("value").agg((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))).alias("pairs"))
    return int(whole.agg(F.coalesce(F.sum("pairs"), F.lit(0.0)) / 2).first()[0])


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``node, root`` of all ``sets (node, n, shared)`` that are linked, also through others.

    ``shared`` lists hashes in one order for all sets; hashes that it leaves out
    must be in no other set.  Two sets are linked if their intersection is at
    least ``percent`` hundredths of their union.
    """
    rows = _prefix_rows(sets, percent)
    size, before, turn = rows.count(), None, 0
    links, tested, groups = [], [], None
    while True:
        now = rows.withColumn("group", F.col("node"))
        if groups is not None:
            now = rows.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
        waiting = _comparisons(now)
        last = waiting == 0 or (turn > 0 and (waiting <= FEW * size or 2 * waiting > before))
        pairs = _crossing_pairs(now, percent) if last else _hub_pairs(now, turn, percent)
        if tested:
            pairs = pairs.join(reduce(DataFrame.unionByName, tested), ["node", "other"], "left_anti")
        if waiting:
            pairs = cut_lineage(pairs)
            tested.append(pairs)
            links.append(cut_lineage(_verified(pairs, sets, percent)))
        if links:
            every = reduce(DataFrame.unionByName, links)
            groups = cut_lineage(connected_components(every.select(F.col("node").alias("a"), F.col("other").alias("b"))))
        if last:
            return groups if groups is not None else rows.select("node", F.col("node").alias("root")).limit(0)
        before, turn = waiting, turn + 1


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if their sets of shingles, ``size`` words each,
    have a Jaccard similarity of ``percent`` hundredths or more.
    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    itself included; it is null only if every id there is null.  A null text
    counts as empty.  Texts without words have no shingles and are linked with
    nothing.  Rows that repeat each get their row; other columns are ignored.
    """
    outlines = _outlines(docs, size, percent)
    keys = cut_lineage(_with_possible_partner(outlines, percent))
    groups = similar_sets(_rare_first(docs, keys, size, percent), percent)
    same = ["d1", "d2"]
    sets = outlines.filter("n > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min("doc_id").alias("least"))
    rooted = cut_lineage(sets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select(*same, "component_id")
    found = outlines.select("doc_id", F.col("n").alias("n_shingles"), *same).join(named, same, "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", alone.alias("component_id"))
