"""Similar word sets against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tastespark.llm import jaccard

SCHEMA = "doc_id bigint, text string, n bigint, node string, root string"


def made_up() -> list[tuple]:
    """Made-up texts: near copies on both sides of the limit, a chain, a large group, a shared passage and odd rows."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    texts = []
    for length in (6, 30, 90, 300):
        base = rng.sample(words, length)
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for at in rng.sample(range(length), min(changes, length)):
                copy[at] = "new"
            texts.append(" ".join(copy))
    base = rng.sample(words, 200)
    for i in range(120):  # near copies of one text, all different
        copy = list(base)
        for at in rng.sample(range(200), 3):
            copy[at] = f"x{i}"
        texts.append(" ".join(copy))
    passage = rng.sample(words, 60)
    texts += [" ".join(passage + rng.sample(words, k)) for k in (4, 9, 12, 20, 40) for _ in range(4)]
    chain = rng.sample(words, 140)
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 40, 6)]
    texts += ["Go  now", "go\nNOW", "go now then", "É a", "é a", None, "", " \t", "go " * 80, "go " * 9]
    rows = [(i, t, 1, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0], None, None, None), (None, "only here", None, None, None), (2, texts[40], None, None, None)]


def brute_force(rows: list[tuple], percent: int) -> Counter:
    sets = []
    for row in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1] or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("percent", [80, 50, 100])
def test_groups_equal_those_of_all_pairs(spark, percent):
    found = jaccard.near_duplicates(spark.createDataFrame(made_up(), SCHEMA), percent=percent)
    assert Counter(map(tuple, found.collect())) == brute_force(made_up(), percent)


def test_no_documents(spark):
    assert jaccard.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
