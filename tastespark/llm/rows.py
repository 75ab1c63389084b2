"""Take rows out of a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.text import whole

#: A list of rows to drop, 16 bytes each, is broadcast up to this length.
BROADCAST_ROWS = 500_000


def row_key() -> list[Column]:
    """What tells documents apart: the id and a 64-bit hash of the text."""
    return [F.col("doc_id").alias("_id"), F.xxhash64(whole("text")).alias("_hash")]


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``gone (_id, _hash)``; all columns stay."""
    listed = cut_lineage(gone.distinct()).withColumnsRenamed({"_id": "_gone_id", "_hash": "_gone_hash"})
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    same = F.col("_id").eqNullSafe(F.col("_gone_id")) & (F.col("_hash") == F.col("_gone_hash"))
    return docs.select(F.struct("*").alias("doc"), *row_key()).join(listed, same, "left_anti").select("doc.*")
