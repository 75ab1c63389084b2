"""Conversations that begin alike, as a trie of their turns.

Conversations are cut into blocks of a few turns.  Each block carries a digest
of everything up to its end, so equal digests mean equal conversations so far,
and grouping by them builds the trie block by block.  Only where different
blocks follow the same beginning is it open at which turn they part; these
blocks, already one row for each kind, are taken apart into turns and grouped
once more.  All other nodes are read off their block.

What a node says about everything below it is a sum over its conversations.
Each node belongs to the smallest of them, and a conversation owns the end of
its path, so a sum over distinct nodes needs one number for each conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.text import whole, word_count

#: A digest of a beginning, in two halves.
DIGEST = ["d1", "d2"]


def _paths(turns: DataFrame) -> DataFrame:
    """Turns numbered from 1, each with the digests up to it and before it, and the words from it on."""
    role, text = whole("role"), whole("text")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    each = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).filter(F.col("conv_id").isNotNull())
    numbered = each.withColumn("depth", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
    # A digest joins one hash for each place, role and text; no order or overflow can disturb it.
    hashed = numbered.select(
        "conv_id", "depth", word_count(F.col("text")).alias("words"),
        F.xxhash64("depth", "role", "text").alias("h1"), F.xxhash64("text", "role", "depth").alias("h2"),
    )
    run = Window.partitionBy("conv_id").orderBy("depth")
    before = run.rowsBetween(Window.unboundedPreceding, -1)
    onward = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_path = Window.partitionBy("conv_id")
    zero = F.lit(0).cast("long")
    return hashed.select(
        "conv_id", "depth", "words",
        F.bit_xor("h1").over(onward).alias("d1"), F.bit_xor("h2").over(onward).alias("d2"),
        F.coalesce(F.bit_xor("h1").over(before), zero).alias("u1"), F.coalesce(F.bit_xor("h2").over(before), zero).alias("u2"),
        (F.sum("words").over(whole_path) - F.coalesce(F.sum("words").over(before), zero)).alias("rest"),
        F.max("depth").over(whole_path).alias("length"),
    )


def _blocks(paths: DataFrame, size: int) -> DataFrame:
    """One row per conversation and block: its turns, its start and end digests, the words from it on."""
    turn = F.struct("depth", *DIGEST, "u1", "u2", "words", "rest")
    cut = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    last = F.element_at("turns", -1)
    return cut.select(
        "conv_id", F.col("turns")[0]["u1"].alias("s1"), F.col("turns")[0]["u2"].alias("s2"), last["d1"].alias("e1"), last["d2"].alias("e2"),
        (last["rest"] - last["words"]).alias("after"),
        F.transform("turns", lambda t: t.withField("rest", t["rest"] - last["rest"] + last["words"])).alias("turns"),
    )


def _gathered(rest: Column) -> list[Column]:
    """How members of a node add up: count, leaves, words ahead, owned words, and the smallest member."""
    return [
        F.sum("n").alias("n"), F.sum("leaves").alias("leaves"), F.sum(F.col("after") + F.col("n") * rest).alias("after"),
        F.sum("own").alias("own"),
        F.min(F.struct(F.col("least.conv_id"), F.col("least.own"), (F.col("least.after") + rest).alias("after"))).alias("least"),
    ]


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node below the root, from conversation blocks with ``own`` words and ``leaves``."""
    least = F.struct("conv_id", "own", "after").alias("least")
    none = F.lit(0).cast("long")
    kinds = cut_lineage(
        blocks.select("s1", "s2", "e1", "e2", "turns", F.lit(1).cast("long").alias("n"), "leaves", "after", "own", least)
        .groupBy("s1", "s2", "e1", "e2").agg(*_gathered(none), F.first("turns").alias("turns"))
    )
    siblings = kinds.groupBy("s1", "s2").agg(F.count("n").alias("siblings"))
    turns = kinds.join(siblings, ["s1", "s2"]).select("siblings", "n", "leaves", "after", "own", "least", F.explode("turns").alias("t"))
    at = ["depth", *DIGEST, "u1", "u2", "words"]
    flat = turns.select("siblings", *[F.col(f"t.{c}").alias(c) for c in [*at, "rest"]], "n", "leaves", "after", "own", "least")
    parted = flat.filter("siblings > 1").groupBy(*at).agg(*_gathered(F.col("rest")))
    shifted = F.struct(F.col("least.conv_id"), F.col("least.own"), (F.col("least.after") + F.col("rest")).alias("after"))
    straight = flat.filter("siblings = 1").select(
        *at, "n", "leaves", (F.col("after") + F.col("n") * F.col("rest")).alias("after"), "own", shifted.alias("least")
    )
    return parted.unionByName(straight)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, for each ``d1, d2`` of ``ends (d1, d2, conv_id)``.

    The ids are sorted over all tasks and joined piece by piece; then one pass
    over the pieces of a node feeds the hash, which holds no more than a piece.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.groupby(DIGEST, sort=False)["conv_id"].agg(first="min", ids=lambda c: ",".join(map(str, c))).reset_index()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for d1, d2, _, ids in batch.itertuples(index=False):
                if key == (d1, d2):
                    digest.update(b",")
                else:
                    done += [(*key, digest.hexdigest())] if key else []
                    key, digest = (d1, d2), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*DIGEST, "ends"])
        if key:
            yield pd.DataFrame([(*key, digest.hexdigest())], columns=[*DIGEST, "ends"])

    laid = ends.select(*DIGEST, "conv_id").repartitionByRange(parts, *DIGEST, "conv_id").sortWithinPartitions(*DIGEST, "conv_id")
    pieces = laid.mapInPandas(join_ids, "d1 long, d2 long, first long, ids string")
    return pieces.repartition(parts, *DIGEST).sortWithinPartitions(*DIGEST, "first").mapInPandas(hashed, "d1 long, d2 long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    The columns, all long but the last:

    * ``conv_id`` and ``depth``: the smallest conversation that begins so, and the number of turns;
    * ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter, null for the root of no turns;
    * ``n_convs``: conversations that begin so; ``n_children``: beginnings one turn longer;
    * ``n_leaves``: beginnings from here on, this one included, that nothing continues;
    * ``saved_tokens``: over the same beginnings, the words of the last turn times the
      conversations after the first, which is what storing each beginning once saves;
    * ``ends_sha256``: digest of the conversations that end here, as ascending decimal ids with commas.

    Turns are ordered by ``turn``, null first, then role and text; null in these
    two counts as empty.  Rows that repeat are turns of their own.  Rows
    without a ``conv_id`` are left out.  ``conversations (conv_id)`` adds
    conversations without any turn.  Without a conversation there is no row.
    ``block`` is the number of turns that are grouped at once; it does not
    change the result.
    """
    paths = cut_lineage(_paths(turns))
    blocks = cut_lineage(_blocks(paths, block))
    zero = F.lit(0).cast("long")
    bare = cut_lineage(
        _nodes(blocks.withColumn("own", zero).withColumn("leaves", zero)).select("depth", *DIGEST, "u1", "u2", "words", "least.conv_id")
    )
    children = bare.groupBy(F.col("u1").alias("d1"), F.col("u2").alias("d2")).agg(F.count("words").alias("n_children"))
    owned = bare.join(children, DIGEST, "left").groupBy("conv_id").agg(
        F.sum("words").alias("own"), F.max(F.col("n_children").isNull().cast("long")).alias("leaves")
    )
    valued = blocks.join(owned, "conv_id", "left").fillna(0, ["own", "leaves"])
    below = _nodes(valued).select(
        "depth", *DIGEST, "u1", "u2", F.col("least.conv_id").alias("conv_id"), F.col("n").alias("n_convs"), F.col("leaves").alias("n_leaves"),
        (F.col("after") - F.col("own") + F.col("least.own") - F.col("least.after")).alias("saved_tokens"),
    )

    firsts = paths.filter("depth = 1").select("conv_id", "rest")
    members = firsts.select("conv_id")
    if conversations is not None:
        members = members.unionByName(conversations.select("conv_id").filter("conv_id is not null")).distinct()
    spoken = firsts.agg(F.sum("rest").alias("all"))
    counted = members.agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"))
    kept = bare.agg(F.sum("words").alias("once"))
    leaves = owned.agg(F.greatest(F.coalesce(F.sum("leaves"), zero), F.lit(1)).alias("n_leaves"))
    root = counted.crossJoin(spoken).crossJoin(kept).crossJoin(leaves).filter("n_convs > 0").select(
        zero.cast("int").alias("depth"), zero.alias("d1"), zero.alias("d2"), F.lit(None).cast("long").alias("u1"), F.lit(None).cast("long").alias("u2"),
        "conv_id", "n_convs", "n_leaves", F.coalesce(F.col("all") - F.col("once"), zero).alias("saved_tokens"),
    )
    ends = paths.filter("depth = length").select(*DIGEST, "conv_id")
    silent = members.join(firsts, "conv_id", "left_anti").select(zero.alias("d1"), zero.alias("d2"), "conv_id")
    parents = bare.select(F.col("d1").alias("u1"), F.col("d2").alias("u2"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        counted.select(zero.alias("u1"), zero.alias("u2"), F.col("conv_id").alias("parent_conv_id"))
    )
    every = root.unionByName(below).join(parents, ["u1", "u2"], "left").join(children, DIGEST, "left")
    return every.join(_end_digests(ends.unionByName(silent)), DIGEST, "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
