"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.llm.running import running_totals


def balanced_shards(rows: DataFrame, order: list[Column], size: str, shards: int = 8) -> DataFrame:
    """Cut ``rows``, sorted by ``order``, into ``shards`` runs of nearly equal total ``size``.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, the place in the shard
    from 0 without gaps.  A row belongs to the shard that holds the middle of
    its span on the axis of summed sizes, so a shard misses its equal share by
    at most one row at either end.  Sizes must be positive.  A row larger than
    a share leaves a neighbouring shard short or empty; an empty table stays
    empty.  ``rows`` should carry keys and sizes, not texts: it is written once
    to the shared folder.
    """
    placed = running_totals(rows, order, {"_start": size})
    total = F.broadcast(rows.agg(F.sum(size).alias("_total")))
    middle = (F.col("_start") + F.col(size) / 2) / F.col("_total")
    sharded = placed.join(total).withColumn("shard", F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("row_index").alias("_first"))
    return sharded.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("row_index") - F.col("_first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` shards by bytes, in the order of ``doc_id``.

    The size of a document is its text in UTF-8 plus one separator byte; a null
    text has only the separator.  Null ids come first.  Rows that repeat are
    placed one by one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = balanced_shards(sized, [F.col("doc_id"), F.col("text_crc32")], "size", shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
