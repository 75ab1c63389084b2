"""Spelling variants: words one letter apart, found through pivotal letter pairs.

One edit can destroy one of two disjoint letter pairs at most.  So two of the
rarest disjoint pairs of every word, its pivots, are looked up among the rarest
pairs of the other words.  A surviving pivot also fixes its place: the edit lies
behind it, and the words are equal up to its end, or before it, and they are
equal from its start on.  The look-up key holds that equal side, which keeps
groups small however common a pair is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.text import whole

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTER = r"[A-Za-zÀ-ÿ]"


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: runs of letters with A-Z lower-cased, and how often they occur."""
    runs = F.regexp_extract_all(whole("text"), F.lit(f"({LETTER}{{{min_length},}})"), F.lit(1))
    written = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("run").alias("n"))
    word = F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")
    return written.select(word, "n").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def rare_pairs(word: str, counts: dict[str, int], order: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of the rarest letter pairs of a word, the places of its pivots, and the limit.

    The limit is the third smallest rank; every pair up to it counts as rare.
    The pivots are the two rare pairs without a common letter that occur in
    the fewest words together, found from left to right.
    """
    pairs = [word[i : i + 2] for i in range(len(word) - 1)]
    limit = sorted(order[p] for p in pairs)[2]
    rare = [i for i, p in enumerate(pairs) if order[p] <= limit]
    lightest, waiting = (math.inf, -1), iter(rare)
    best, ready = (math.inf, -1, -1), next(waiting)
    for place in rare:
        while ready <= place - 2:
            lightest = min(lightest, (counts[pairs[ready]], ready))
            ready = next(waiting)
        best = min(best, (lightest[0] + counts[pairs[place]], lightest[1], place))
    return rare, list(best[1:]), limit


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for all ``words (word, n)`` that one edit tells apart, both ways round.

    Words are distinct and have at least four letters.  The counts of letter
    pairs go to all tasks; there are at most as many as pairs of letters.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    found = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect()
    counts = {r["pair"]: r["count"] for r in found}
    order = {p: i for i, p in enumerate(sorted(counts, key=lambda p: (counts[p], p)))}

    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in batch.itertuples(index=False):
                rare, pivots, limit = rare_pairs(word, counts, order)
                for i in rare:
                    rows += [(side, word, n, limit, i in pivots) for side in (f"<{word[: i + 2]}", f">{word[i:]}")]
            yield pd.DataFrame(rows, columns=["side", "word", "n", "limit", "pivot"])

    every = cut_lineage(words.select("word", "n").mapInPandas(sides, "side string, word string, n long, limit int, pivot boolean"))
    pivots = every.filter("pivot").select("side", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("limit").alias("other_limit"))
    near = (
        (F.col("other_limit") <= F.col("limit")) & (F.abs(F.length("word") - F.length("other")) <= 1)
        & (F.levenshtein("word", "other", 1) == 1)
    )
    met = every.join(pivots, (every["side"] == pivots["side"]) & near)

    one, two = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    both = F.array(F.struct(one.alias("a"), two.alias("b")), F.struct(two.alias("a"), one.alias("b")))
    return met.select(F.inline(both)).select(
        "a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")
    ).distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``docs``.

    Words are runs of letters (A-Z lower-cased) of ``min_length`` or more that
    occur ``min_count`` times in all.  ``form`` is the most frequent word that
    one inserted, deleted or replaced letter makes of it, the first in
    code-point order among equals, if it is at least ``times`` as frequent;
    else null.  ``root`` is reached by going from form to form; a word without
    a form is its own root.  ``n_near`` counts all words one edit away.

    A null text has no words.  Repeated rows count each time.  Columns other
    than ``text`` are ignored.
    """
    if min_length < 4 or times < 2:
        raise ValueError("words need four letters or more, and forms must be at least twice as frequent")
    words = cut_lineage(word_counts(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("other").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    formed = cut_lineage(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n"),
    ))
    # Each step to a form multiplies the frequency, so the chains are short; every turn doubles the steps taken.
    most = formed.agg(F.max("n")).first()[0] or 1
    steps = 1 + int(math.log(max(1.0, most / max(1, min_count)), times))
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(steps.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root").select("word", F.col("next").alias("root")))
    return formed.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
