"""Exact deduplication against an index of texts seen before.

The index holds one entry per distinct text: its full SHA-256 digest and a
locator of the row that stays.  Entries lie in the slots of a minimal perfect
hash function, so a lookup reads one slot and compares whole digests; it never
takes a stranger for a member.  Digests that are not members are grouped among
themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.rows import row_key, without
from tastespark.llm.text import SPACE_RUN, whole

#: Distinct digests that one part of the index should hold.
PART_ENTRIES = 20_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def digest(text: Column) -> Column:
    """SHA-256 of the text with every run of white space read as one space."""
    return F.unhex(F.sha2(F.regexp_replace(text, SPACE_RUN, " ").cast("binary"), 256))


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls in the bit array of a level."""
    word = digests[:, level % 4] ^ (digests[:, (level + 1) % 4] * _ODD[level % 4] + np.uint64(level))
    return ((word ^ (word >> np.uint64(29))) * _ODD[(level + 1) % 4] >> np.uint64(16)) % np.uint64(size)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash function of distinct digests.

    At each level a digest that falls alone on a position claims it by a set
    bit; the others try the next level.  The slot of a digest is the number of
    set bits before its own.
    """
    sizes, levels, left = [], [], digests
    while len(left):
        size = 2 * len(left) + 1
        at = _place(left, len(sizes), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest, or -1 where no bit answers; a stranger may get any slot."""
    rank = np.cumsum(bits) - 1
    slots, open_ = np.full(len(digests), -1), np.arange(len(digests))
    start = 0
    for level, size in enumerate(sizes):
        at = start + _place(digests[open_], level, size).astype(np.int64)
        hit = bits[at]
        slots[open_[hit]] = rank[at[hit]]
        open_ = open_[~hit]
        start += size
    return slots


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, digests)), np.uint64).reshape(-1, 4)


def group_texts(rows: DataFrame) -> DataFrame:
    """One row per distinct ``digest`` of ``rows (doc_id, digest)``.

    ``first_id`` is the smallest id (null only if all are), ``n_first`` the
    number of rows that have it, ``n_rows`` the number of all rows.  Ids are
    counted first, which spreads a text that fills much of the table.
    """
    per_id = rows.groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("n"))
    found = per_id.groupBy("digest").agg(F.min(order).alias("first"), F.sum("n").alias("n_rows"))
    return found.select("digest", F.col("first.doc_id").alias("first_id"), F.col("first.n").alias("n_first"), "n_rows")


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")


def build_index(groups: DataFrame, parts: int) -> DataFrame:
    """The index of :func:`group_texts` rows, one row per part; it can be stored as Parquet."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests = _words(rows["digest"])
        sizes, bits = perfect_hash(digests)
        order = np.argsort(find_slots(digests, sizes, bits))
        slots = rows.iloc[order]
        return pd.DataFrame({
            "part": [rows["part"].iloc[0]],
            "sizes": [sizes],
            "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[order].tobytes()],
            "first_id": [[None if pd.isna(x) else int(x) for x in slots["first_id"]]],
            "n_first": [slots["n_first"].tolist()],
            "n_rows": [slots["n_rows"].tolist()],
        })

    schema = (
        "part int, sizes array<int>, bits binary, digests binary, "
        "first_id array<bigint>, n_first array<bigint>, n_rows array<bigint>"
    )
    return groups.select("*", _part(parts)).groupBy("part").applyInPandas(build, schema)


def merge_batch(index: DataFrame, batch: DataFrame, parts: int) -> DataFrame:
    """Look a batch of :func:`group_texts` rows up in the index.

    Returns the groups of index and batch together, with ``known`` telling
    whether the index had the text.  A text in both keeps the index's row; the
    batch's copies are repeats.
    """

    def look_up(entry: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        groups = []
        new = new.drop(columns="part")
        member = np.zeros(len(new), bool)
        if len(entry):
            e = entry.iloc[0]
            sizes = [int(x) for x in e["sizes"]]
            bits = np.unpackbits(np.frombuffer(e["bits"], np.uint8), count=sum(sizes)).astype(bool)
            held = np.frombuffer(e["digests"], np.uint64).reshape(-1, 4)
            total = np.array(e["n_rows"], np.int64)
            if len(new):
                asked = _words(new["digest"])
                slot = find_slots(asked, sizes, bits)
                member = (slot >= 0) & (held[slot] == asked).all(axis=1)
                np.add.at(total, slot[member], new["n_rows"].to_numpy()[member])
            groups.append(pd.DataFrame({
                "digest": [x.tobytes() for x in held], "first_id": pd.array(list(e["first_id"]), "Int64"),
                "n_first": list(e["n_first"]), "n_rows": total, "known": True,
            }))
        own = new[~member].assign(known=False)
        groups.append(own.assign(first_id=own["first_id"].astype("Int64")))
        return pd.concat(groups, ignore_index=True)[["digest", "first_id", "n_first", "n_rows", "known"]]

    keyed = batch.select("*", _part(parts))
    schema = "digest binary, first_id bigint, n_first bigint, n_rows bigint, known boolean"
    return index.groupBy("part").cogroup(keyed.groupBy("part")).applyInPandas(look_up, schema)


def _decided(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row keys with digests, and the group of each digest.

    The lower half of the id range plays the texts seen before, the rest and
    the rows without an id the new batch; so an index entry always has the
    smaller id.
    """
    rows = cut_lineage(docs.select(*row_key(), digest(whole("text")).alias("digest")))
    n, low, high = rows.agg(F.count(F.lit(1)), F.min("_id"), F.max("_id")).first()
    middle = 0 if low is None else (low + high) // 2
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // PART_ENTRIES)
    keyed = rows.select(F.col("_id").alias("doc_id"), "digest")
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    index = build_index(group_texts(keyed.filter(old)), parts)
    return rows, merge_batch(index, group_texts(keyed.filter(~old)), parts)


def mark_repeats(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: the row that stays for its text, and whether it is this one.

    Of equal texts the smallest ``doc_id`` stays; null ids come last.  If rows
    repeat that id with an equal text, one of them is kept.  A null text counts
    as empty.
    """
    rows, groups = _decided(docs)
    per_id = rows.groupBy(F.col("_id").alias("doc_id"), "digest").agg(F.count(F.lit(1)).cast("int").alias("n"))
    joined = per_id.join(groups, "digest").select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    return joined.select(
        "doc_id",
        F.col("first_id").alias("keep_id"),
        F.col("n_rows").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, all columns included; see :func:`mark_repeats`."""
    rows, groups = _decided(docs)
    repeated = cut_lineage(groups.filter("n_rows > 1"))
    inside = rows.join(repeated, "digest")
    kept = without(docs, inside.filter(~F.col("_id").eqNullSafe(F.col("first_id"))).select("_id", "_hash"))
    if repeated.filter("n_first > 1").isEmpty():
        return kept
    twice = repeated.filter("n_first > 1").select("digest")
    text = digest(whole("text"))
    packed = kept.select(F.struct("*").alias("doc"), text.alias("digest"))
    single = packed.join(twice, "digest", "left_anti")
    several = packed.join(twice, "digest", "left_semi").dropDuplicates(["digest"])
    return single.unionByName(several).select("doc.*")
