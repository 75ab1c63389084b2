"""The prefix trie against one built in memory, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tastespark.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, n_convs string"


def made_up() -> list[tuple]:
    """Made-up chat turns: shared beginnings, copies, one long conversation and odd rows."""
    rng = random.Random(9)
    rows = []
    for conv in range(60):
        length = 40 if conv == 7 else rng.randint(1, 11)
        said = [rng.choice(["yes", "no then", "and so on"]) if rng.random() < 0.25 else f"turn {i}" for i in range(length)]
        rows += [(conv, i, ("user", "bot")[i % 2], t) for i, t in enumerate(said)]
    rows += [(60, None, None, None), (60, 1, "user", ""), (61, 3, "user", "turn 0"), (61, 3, "bot", "b"), (61, 3, "bot", "a"), (None, 0, "user", "turn 0")]
    rows += [(62, r[1], r[2], r[3]) for r in rows if r[0] == 5] + [rows[0]]
    return [(*r, "clash", "clash") for r in rows]


def in_memory(rows: list[tuple], silent: list[int]) -> Counter:
    turns = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}
    members, children, leaves, saved = defaultdict(set), defaultdict(set), {}, {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        words = len(path[-1][1].split()) if path else 0
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
    return Counter(
        (
            min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]), leaves[path], saved[path],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if paths[c] == path).encode()).hexdigest(),
        )
        for path, found in members.items()
    )


@pytest.mark.parametrize("block", [1, 4, 50])
def test_nodes_equal_those_in_memory(spark, block):
    silent = spark.createDataFrame([(90,), (91,), (3,), (None,)], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(made_up(), SCHEMA), silent, block)
    assert Counter(map(tuple, found.collect())) == in_memory(made_up(), [90, 91])


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id bigint")).collect()] == [(2, 0, None, 2, 0, 1, 0)]
