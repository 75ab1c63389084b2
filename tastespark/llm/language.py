"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.llm.text import whole

#: Hash buckets for the n-grams of each length.
BUCKETS = 1 << 14
LENGTHS = (1, 2, 3)

#: Characters that are scored at once.
CHUNK = 1 << 18

#: Name of the result for texts without a letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``log_probs[i, j]``: log probability of bucket ``i`` in language ``j``; ``log_prior[j]``: of the language."""

    languages: list[str]
    log_probs: np.ndarray
    log_prior: np.ndarray


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams of the lower-cased text: one row per length.

    Spaces around the text stand for its edges, so that each row has an n-gram
    for each character.
    """
    codes = np.frombuffer(f" {text.lower()}   ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    n = len(codes) - 3
    out = np.empty((len(LENGTHS), n), np.int64)
    mixed = np.zeros(n, np.uint64)
    for k in range(max(LENGTHS)):
        mixed = (mixed + codes[k : k + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in LENGTHS:
            row = LENGTHS.index(k + 1)
            out[row] = (mixed >> np.uint64(40)) % np.uint64(BUCKETS) + np.uint64(row * BUCKETS)
    return out


def train_language_model(labelled: DataFrame, per_language: int = 2000) -> LanguageModel | None:
    """Fit the model on ``labelled (doc_id, text, lang)``.

    Each language gives at most about ``per_language`` documents, those with
    the smallest hash of the id; more do not change the model noticeably.
    Rows without a language or text teach nothing.  None if no row is left.
    The model is the same however the rows are partitioned.
    """
    known = labelled.filter("lang is not null")
    # Without the texts, so that this pass reads two narrow columns.
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    ticket = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    order = {lang: i for i, lang in enumerate(languages)}
    width = BUCKETS * len(LENGTHS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), width), np.int64)
        for rows in batches:
            for text, lang in zip(rows["text"], rows["lang"]):
                counts[order[lang]] += np.bincount(gram_buckets(text).ravel(), minlength=width)
        language, bucket = counts.nonzero()
        if len(language):
            yield pd.DataFrame({"language": language, "bucket": bucket, "n": counts[language, bucket]})

    # Every task counts its part of the sample; the sums have one row per language and bucket at most.
    sample = known.filter(ticket < shares[F.col("lang")]).filter("text is not null").select("text", "lang")
    summed = sample.mapInPandas(count, "language int, bucket int, n bigint").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), width))
    counts[summed["language"].to_numpy(), summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    learnt = counts.any(axis=1)
    if not learnt.any():
        return None
    languages, counts = [x for x, kept in zip(languages, learnt) if kept], counts[learnt]
    probs = (counts + 0.5).reshape(len(languages), len(LENGTHS), BUCKETS)
    logs = np.log(probs / probs.sum(axis=2, keepdims=True)).reshape(len(languages), width)
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.ascontiguousarray(logs.T, np.float32), np.log(prior / prior.sum()))


def score_text(text: str | None, model: LanguageModel | None) -> tuple[str, float]:
    """The likeliest language and its posterior probability.

    A text without a letter, or a missing model, gives ``und`` and 0.  The
    n-grams of a text overlap, so their evidence is divided by the number of
    lengths.
    """
    if not text or model is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    total = np.zeros(len(model.languages))
    for at in range(0, len(text), CHUNK):
        buckets = gram_buckets(text[at : at + CHUNK]).ravel()
        total += model.log_probs[buckets].sum(axis=0, dtype=np.float64)
    total = total / len(LENGTHS) + model.log_prior
    weight = np.exp(total - total.max())
    best = int(weight.argmax())
    return model.languages[best], float(weight[best] / weight.sum())


def language_of(text: Column, model: LanguageModel | None, spark) -> Column:
    """Column of structs ``lang_pred, score`` for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([score_text(t, shared.value) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def held_out() -> Column:
    """A fixed quarter of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every row of ``docs``.

    The model learns from rows that have a language and are not held out.
    Null ids are never held out, and cannot be told apart when sampling.
    """
    model = train_language_model(docs.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model, docs.sparkSession).alias("p"))
    return scored.select("doc_id", "held_out", "p.lang_pred", "p.score")


def known_language_only(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts of no determinable language: no letters, or a score below ``least``.

    If no row has both a language and a text, there are no scores, and only texts without a letter go.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.filter(whole("text").rlike(r"\p{L}"))
    packed = docs.select(F.struct("*").alias("doc"), whole("text").alias("_text"))
    scored = packed.select("doc", language_of(F.col("_text"), model, docs.sparkSession).alias("p"))
    return scored.filter((F.col("p.lang_pred") != UNDETERMINED) & (F.col("p.score") >= least)).select("doc.*")
