"""Toxicity from a weighted finite-state grammar over clauses.

A clause is read as a string of symbols: insults, threats, targets, negations
and verbs of reporting.  A cascade of small transducers rewrites and weighs it,
each reading what the one before wrote: a denied or reported insult counts
less, one with a target counts more, and a threat counts only with a target.
Words outside the built-in lists become insults by the labels: word stems that
are far more frequent in toxic documents.  A logistic model over the clause
scores gives the probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.language import held_out
from tastespark.llm.text import whole

SYMBOLS = {
    "insult": "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb imbecile",
    "threat": "kill hurt destroy murder strangle stab shoot beat",
    "target": "you your yours u he she they him her them",
    "not": "not never no isn aren wasn nicht kein pas non",
    "said": "said says wrote called reported quoted claims claimed",
}
SYMBOL = {word: symbol for symbol, words in SYMBOLS.items() for word in words.split()}

#: Weight of the built-in insults and threats, and the most that a learnt stem weighs.
STRONG = 6.0

#: Lengths of word beginnings that may carry a learnt weight; whole words may as well.
STEMS = (3, 4, 5, 6)

WORDS = re.compile(r"[^\W\d_]+").findall
CLAUSES = re.compile(r"[.!?;:\n]+").split

#: Words that a task remembers the weight of.
REMEMBERED = 300_000


@dataclass(frozen=True)
class Transducer:
    """``arcs[state, symbol] = next state, output, factor``; ``*`` stands for any other symbol."""

    start: str
    arcs: dict[tuple[str, str], tuple[str, str, float]]

    def step(self, state: str, symbol: str) -> tuple[str, str, float]:
        after, output, factor = self.arcs.get((state, symbol)) or self.arcs.get((state, "*")) or (state, symbol, 1.0)
        return after, symbol if output == "*" else output, factor


NEGATION = Transducer("plain", {
    ("plain", "not"): ("denied", "word", 1.0),
    ("denied", "insult"): ("plain", "insult", 0.3),
    ("denied", "threat"): ("plain", "word", 1.0),
    ("denied", "*"): ("fading", "*", 1.0),
    ("fading", "insult"): ("plain", "insult", 0.3),
    ("fading", "threat"): ("plain", "word", 1.0),
    ("fading", "*"): ("plain", "*", 1.0),
})
REPORTED = Transducer("direct", {
    ("direct", "said"): ("reported", "word", 1.0),
    ("reported", "insult"): ("reported", "insult", 0.5),
    ("reported", "threat"): ("reported", "threat", 0.5),
})
TARGETED = Transducer("open", {
    ("open", "target"): ("aimed", "target", 1.0),
    ("aimed", "insult"): ("aimed", "insult", 1.3),
})
THREAT = Transducer("calm", {
    ("calm", "threat"): ("threatening", "word", 1.0),
    ("threatening", "target"): ("calm", "threatened", 1.0),
})
CASCADE = (NEGATION, REPORTED, TARGETED, THREAT)


def clause_score(symbols: list[str], weights: list[float]) -> float:
    """Total weight of the insults and completed threats that leave the cascade."""
    states = [t.start for t in CASCADE]
    total = 0.0
    for symbol, weight in zip(symbols, weights):
        for i, transducer in enumerate(CASCADE):
            states[i], symbol, factor = transducer.step(states[i], symbol)
            weight *= factor
        if symbol == "insult":
            total += weight
        elif symbol == "threatened":
            total += STRONG
    return total


@dataclass
class Lexicon(dict):
    """Word -> weight as an insult or threat; learnt stems apply to all words that begin with them."""

    stems: dict[str, float] = field(default_factory=dict)

    def __missing__(self, word: str) -> float:
        known = [self.stems.get(word[:k], 0.0) for k in STEMS] + [self.stems.get(f"{word} ", 0.0)]
        weight = STRONG if SYMBOL.get(word) in ("insult", "threat") else max(known)
        if len(self) < REMEMBERED:
            self[word] = weight
        return weight


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Matched weight and matched clauses by length of the text, the matched weight and the length."""
    n = matched = 0
    total = 0.0
    for clause in CLAUSES((text or "").lower()):
        words = WORDS(clause)
        n += len(words)
        weights = list(map(lexicon.__getitem__, words))
        if any(weights):
            symbols = [SYMBOL.get(w) or ("insult" if x else "word") for w, x in zip(words, weights)]
            score = clause_score(symbols, weights)
            total += score
            matched += score > 0
    return [1.0, 50 * total / (20 + n), math.log1p(total), 50 * matched / (20 + n), math.log(n + 1) / 5]


#: Model without labels: about one insult in 50 words makes a text toxic.
UNTRAINED = np.array([-4.0, 0.8, 0.8, 0.0, 0.0])


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents by stem and label, each word counted once a document."""
    words = (Counter(), Counter())
    for rows in batches:
        for text, toxic in zip(rows["text"], rows["toxic"]):
            words[toxic].update(set(WORDS(text.lower())))
    stems = (Counter(), Counter())
    for label in (0, 1):
        for word, n in words[label].items():
            stems[label][f"{word} "] += n
            for k in STEMS:
                if len(word) > k:
                    stems[label][word[:k]] += n
    names = list(stems[0].keys() | stems[1].keys())
    if names:
        yield pd.DataFrame({"stem": names, "clean": [stems[0][x] for x in names], "toxic": [stems[1][x] for x in names]})


def _sketch(text: str) -> int:
    """The smallest hash of three words in a row: mostly the same for near copies."""
    words = WORDS(text.lower())
    return min(zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2)))


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = 4000, clean_rows: int = 8000, most_stems: int = 2000):
    """Learn stems and the logistic model from labelled documents.

    At most about ``toxic_rows`` and ``clean_rows`` documents are read, chosen
    by a hash of the id, and of near copies one.  Returns the stems and the
    coefficients; without documents of both labels, the built-in ones.
    """
    given = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in given.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return {}, UNTRAINED
    ticket = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("toxic") == 1, toxic_rows / sizes[1]).otherwise(clean_rows / sizes[0])
    chosen = F.broadcast(given.filter(ticket < share))
    rows = docs.select("doc_id", whole("text").alias("text")).join(chosen, "doc_id")
    sample = cut_lineage(rows.withColumn("sketch", F.udf(_sketch, "long")("text")).dropDuplicates(["sketch"]).select("text", "toxic"))

    counts = sample.mapInPandas(_stem_counts, "stem string, clean long, toxic long").groupBy("stem")
    summed = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # A stem's whole-word rows end in a space, so each word counts once here.
    clean, toxic = summed.filter(F.col("stem").endswith(" ")).agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return {}, UNTRAINED
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + F.least(F.lit(1.0), 0.5 + F.col("clean"))) / (clean + 1)))
    evidence = F.col("toxic") * F.col("weight")
    learnt = summed.withColumn("weight", odds).filter((F.col("toxic") >= 4) & (F.col("weight") > 1.5) & (evidence > 18))
    stems = {r["stem"]: min(r["weight"], STRONG) for r in learnt.orderBy(evidence.desc(), "stem").limit(most_stems).collect()}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(stems=stems)
        for part in filter(len, batches):
            yield pd.DataFrame({"x": [text_features(t, lexicon) for t in part["text"]], "y": part["toxic"]})

    found = sample.mapInPandas(measure, "x array<double>, y int").collect()
    x, y = np.array([r["x"] for r in found]), np.array([r["y"] for r in found])
    # The sample holds toxic documents more often than the corpus does.
    weight = np.where(y == 1, sizes[1] / max((y == 1).sum(), 1), sizes[0] / max((y == 0).sum(), 1))
    return stems, fit_logistic(x, y, weight / weight.mean())


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, by Newton's method."""
    b = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        curve = weight * p * (1 - p) + 1e-6
        b += np.linalg.solve(x.T @ (x * curve[:, None]) + ridge * np.eye(len(b)), x.T @ (weight * (y - p)) - ridge * b)
    return b


def toxicity(text: Column, stems: dict[str, float], coefficients: np.ndarray) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(stems=stems)
        for texts in batches:
            x = np.array([text_features(t, lexicon) for t in texts]).reshape(-1, len(coefficients))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Labels of held-out ids are not read.  Null and empty texts get the score
    of a text without matches.
    """
    stems, coefficients = train(docs, labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), stems, coefficients).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
