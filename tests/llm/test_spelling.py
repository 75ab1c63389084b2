"""Spelling variants against a comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tastespark.llm import spelling

SCHEMA = "text string, word string, n bigint"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up() -> list[tuple]:
    """Made-up words over few letters, with misspellings of frequent ones."""
    rng = random.Random(3)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("aabcé", k=rng.randint(6, 9)))
        words += [word] * rng.choice([5, 30, 160, 900])
        for _ in range(4):
            at = rng.randrange(len(word))
            words += [word[:at] + rng.choice(["", "c", "ab"]) + word[at + 1 :]] * rng.choice([4, 5, 7, 40])
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "12 34", "ABCDEF-abcdef;Abcdef abcdef×abcdef2abcdef", "Éabcdef " * 5, "short " * 9, "aaaaaaaa " * 6, "aaaaaaa " * 31]
    texts += ["stringy " * 5, "strings " * 30, "strongs " * 200]
    return [(t, "clash", 1) for t in texts] + [(texts[0], None, None)]


def test_forms_equal_those_of_all_pairs(spark):
    lower = {ord(c): c.lower() for c in spelling.CAPITALS}
    runs = Counter(w.translate(lower) for t, *_ in made_up() for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {w: min(found, key=lambda o: (-words[o], o), default=None) for w, found in near.items()}
    form = {w: o if o and words[o] >= 5 * words[w] else None for w, o in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = Counter((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())
    assert any(form[form[w]] for w in words if form[w])
    assert Counter(map(tuple, spelling.spelling_variants(spark.createDataFrame(made_up(), SCHEMA)).collect())) == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None, "", 0)], SCHEMA)).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], SCHEMA), min_length=3)
