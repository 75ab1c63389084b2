"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed shuffled order and may send the
queue up to ``max_repeats`` times.  The virtual finish time of a copy is the
number of words its source has sent by then, divided by the source's weight.
The mix takes all copies that finish before the virtual time at which the
sources, served in proportion to their weights, have used up the word budget.
A source that runs out simply stops, which leaves its share to the others.
That time follows from the sizes of the sources, so one very long document
can't push other sources off their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.running import running_totals
from tastespark.llm.text import whole, word_count

#: Weights dealt in turn to the sources in order of their names.
CYCLE = (5, 2, 1)

#: A table of one row per source is broadcast up to this many rows.
BROADCAST_SOURCES = 100_000


def _ticket() -> Column:
    """Place in the shuffled queue: a hash that depends on the document only."""
    return F.struct(F.xxhash64("doc_id", whole("text")).alias("h"), F.col("doc_id"))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source, source_size, weight, target`` for a table of ``source, size``.

    The words of all sources are shared by weight.  No target exceeds
    ``max_repeats`` times its source; what is left over goes to the others.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = running_totals(per_source, [F.col("source").asc_nulls_last()], {})
    turn = (F.col("row_index") % len(cycle)).cast("int")
    full = F.col("source_size") * max_repeats
    weighted = named.select(
        "source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in cycle]), turn).alias("weight")
    ).withColumn("_full", full.cast("double"))
    # The virtual time at which a source runs out decides who is capped.
    drained = running_totals(weighted, [F.col("_full") / F.col("weight")], {"_spent": "_full", "_gone": "weight"})
    whole_mix = drained.agg(F.sum("source_size").alias("_budget"), F.sum("weight").alias("_weights"))
    served = F.col("_spent") + F.col("_full") / F.col("weight") * (F.col("_weights") - F.col("_gone"))
    capped = F.when(served <= F.col("_budget"), True).otherwise(False)
    state = drained.join(F.broadcast(whole_mix)).withColumn("_capped", capped)
    level = state.agg(
        (
            (F.max("_budget") - F.coalesce(F.sum(F.when(F.col("_capped"), F.col("_full"))), F.lit(0.0)))
            / F.sum(F.when(~F.col("_capped"), F.col("weight")))
        ).alias("_level")
    )
    reach = F.coalesce(F.least(F.col("_full"), F.col("weight") * F.col("_level")), F.col("_full"))
    return state.join(F.broadcast(level)).select("source", "source_size", "weight", reach.alias("target"))


def mix_plan(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, max_repeats: int = 3) -> DataFrame:
    """What the mix takes of each source, as one row per source.

    ``rounds`` is how often the whole queue is sent; documents up to ``last``
    in the shuffled order are sent once more.
    """
    sizes = cut_lineage(docs.select("source", _ticket().alias("_ticket"), word_count(whole("text")).alias("size")))
    targets = cut_lineage(source_targets(sizes, cycle, max_repeats))
    by_source = [F.col("source").asc_nulls_last()]
    starts = running_totals(targets.select("source", "source_size", "weight", "target"), by_source, {"_first": "source_size"})
    queued = running_totals(sizes.filter("size > 0"), [*by_source, F.col("_ticket")], {"_before": "size"})
    sources = _as_small(starts.withColumnRenamed("source", "_source").drop("row_index"))
    stamped = queued.drop("row_index").join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        # The middle of the document decides, so a cut errs by half a document at most.
        "_sent", F.col("_before") - F.col("_first") + F.col("size") / 2
    )
    rounds = F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(max_repeats))
    cut = stamped.withColumn("_rounds", rounds)
    last = cut.groupBy("_source").agg(
        F.max("_rounds").alias("rounds"),
        F.max(F.when(F.col("_sent") <= F.col("target") - F.col("_rounds") * F.col("source_size"), F.col("_ticket"))).alias("last"),
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return plan.withColumn("rounds", F.coalesce("rounds", F.lit(0)))


def _as_small(sources: DataFrame) -> DataFrame:
    """One row per source, broadcast if they are as few as usual."""
    fixed = cut_lineage(sources)
    return F.broadcast(fixed) if fixed.count() <= BROADCAST_SOURCES else fixed


def mix_documents(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, max_repeats: int = 3) -> DataFrame:
    """All columns of ``docs`` packed in ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    Sizes are counted in words.  Documents without words have size 0 and no
    copies.  Null is a source like any other and comes last in the order of
    names.  Rows equal in id and text share one place in the queue, so all of
    them are taken or none.  An empty table gives an empty result.
    """
    plan = _as_small(mix_plan(docs, cycle, max_repeats).withColumnRenamed("source", "_source"))
    queued = docs.select(
        F.struct("*").alias("doc"), F.col("source").alias("_of"), _ticket().alias("_ticket"), word_count(whole("text")).alias("size")
    )
    extra = F.when(F.col("_ticket") <= F.col("last"), 1).otherwise(0)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.least(F.col("rounds") + extra, F.lit(max_repeats)))
    return queued.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).select(
        "doc", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    taken = mix_documents(docs, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_word_counts(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    return mix_documents(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
