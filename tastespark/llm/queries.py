"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``pages`` as Parquet.

Each function takes the session and the folder and returns a DataFrame with one
row per document or page, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastespark.llm import bpe, exact_dedup, html_text, jaccard, language, mixing, passages, quality, sharding, simhash, toxicity
from tastespark.sources.tables import read_table


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    return bpe.token_digests(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of every document."""
    return mixing.mixed_word_counts(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from three quarters of the labels."""
    return toxicity.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text, up to white space."""
    return exact_dedup.mark_repeats(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    return language.identify_languages(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a long passage that repeats in the documents: one row each."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document with those that share four fifths of its five-word shingles."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents"))
