"""From raw documents to token ids, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``.  :func:`run` writes each result to the
cluster's shared folder and reads it back as the next stage's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastespark.functions.storage import shared_dir
from tastespark.llm import bpe, exact_dedup, language, mixing, simhash
from tastespark.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined."""
    return language.known_language_only(docs)


def drop_exact_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per text, up to white space."""
    return exact_dedup.drop_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of near-duplicates: 4-word shingles, at most 4 differing bits."""
    return simhash.one_per_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixing.mixed_rows(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every text; ``ids`` are little-endian unsigned 32-bit integers.

    ``n_bytes`` is the length of the text that the ids decode to.
    """
    encoded = bpe.encode_documents(docs, bpe.share_ranks(spark), decode=True)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.octet_length("decoded").cast("long").alias("n_bytes"),
        "ids",
    )


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_exact_repeats),
    ("near_dedup", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of the folder."""
    docs = read_table(spark, data_dir, "documents")
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
