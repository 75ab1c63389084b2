"""Runs of words that several documents of a corpus hold, wherever their lines break.

Every window of ``least`` words has an anchor: the half-window with the lowest
hash in it.  Equal windows have equal anchors, so windows are brought together
by anchor, one row for all windows that share it, and compared there.  Windows
that repeat are then joined into the longest runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters whose windows are compared in one task.
TASK_CHARS = 12_000_000
#: Bytes of texts whose windows are worked out at once; a longer text is on its own.
BATCH_BYTES = 300_000

_BASE, _STEP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _BASE
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: a hash that ignores the case of A-Z, first character, end, and line number."""
    data = text.encode()
    words = data.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lines = np.searchsorted(np.flatnonzero(raw == 10), starts)
    if len(raw) != len(text):
        characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        starts, ends = characters[starts], characters[ends]
    return hashes, starts, ends, lines


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    powers = _powers(_STEP, size + 1)
    out = np.zeros(len(words) - size + 1, np.uint64)
    # Runs of 1, 2, 4 ... words, of which those that add up to the size are joined.
    part, width, done = words, 1, 0
    while True:
        if size & width:
            out += part[done : done + len(out)] * powers[done]
            done += width
        if done == size:
            return _mixed(out)
        part = part[:-width] + part[width:] * powers[width]
        width *= 2


def lowest_places(values: np.ndarray, size: int) -> np.ndarray:
    """Where the lowest value of every ``size`` neighbours is; the first of equal ones."""
    places, width = np.arange(len(values)), 1
    while width < size:
        # Two stretches that overlap or touch make a longer one.
        step = min(width, size - width)
        places = np.where(values[:-step] <= values[step:], places[:-step], places[step:])
        values = np.minimum(values[:-step], values[step:])
        width += step
    return places


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that follow each other in ``data``; ``ends`` begins with 0."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])


def anchored_windows(table: pa.RecordBatch, least: int) -> pa.RecordBatch | None:
    """For each anchor of the texts: its hash, the first window, and of all its windows the hashes and places.

    A place is the start, end and line of a window.  None if no text has ``least`` words.
    """
    texts = table["text"].to_pylist()
    words, starts, ends, lines = word_hashes("\n".join(texts))
    if len(words) < least:
        return None
    sizes, breaks = (np.array(x) for x in ([len(t) + 1 for t in texts], [t.count("\n") + 1 for t in texts]))
    first_char, first_line = np.cumsum(sizes) - sizes, np.cumsum(breaks) - breaks
    owner = np.searchsorted(first_char, starts, side="right") - 1
    first_word = np.searchsorted(owner, np.arange(len(texts)))
    # Windows lie within one text.
    here = np.flatnonzero(owner[: len(words) - least + 1] == owner[least - 1 :])
    if not len(here):
        return None
    half = (least + 1) // 2
    halves = gram_hashes(words, half)
    anchors, doc = lowest_places(halves, least - half + 1)[here], owner[here]
    windows = (gram_hashes(words, least)[here] >> np.uint64(32)).astype("<u4")
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    places = np.stack((starts[here] - first_char[doc], ends[here + least - 1] - first_char[doc], lines[here] - first_line[doc]), axis=1)
    steps = np.diff(places, axis=0, prepend=0)
    steps[cuts] = places[cuts]
    # Nearly all bytes but the lowest are 0: apart from those, they take little room once compressed.
    octets = steps.astype("<i4").view(np.uint8).reshape(-1, 4)
    edges, mine = np.append(cuts, len(here)), doc[cuts]
    return pa.RecordBatch.from_pydict({
        **{c: table[c].take(pa.array(mine)) for c in ("none", "id", "text_key")},
        "anchor": halves[anchors[cuts]].view(np.int64), "word": (here[cuts] - first_word[mine]).astype(np.int32),
        "windows": _binary(windows, 4 * edges), "low": _binary(octets[:, 0], 3 * edges), "high": _binary(octets[:, 1:], 9 * edges),
    })


def _unpacked(rows: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Start, end and line of every window of the rows, which have ``counts`` windows each."""
    octets = np.empty((3 * counts.sum(), 4), np.uint8)
    octets[:, 0] = np.frombuffer(b"".join(rows["low"]), np.uint8)
    octets[:, 1:] = np.frombuffer(b"".join(rows["high"]), np.uint8).reshape(-1, 3)
    sums = octets.view("<i4").reshape(-1, 3).cumsum(axis=0, dtype=np.int64)
    before = np.concatenate((np.zeros((1, 3), np.int64), sums))[np.cumsum(counts) - counts]
    return (sums - np.repeat(before, counts, axis=0)).T


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


SPAN = "none boolean, id bigint, text_key bigint, line int, start int, stop int, word int, n_words int, first_none boolean, first_id bigint, group_size bigint, removed boolean"
NAMES = [x.split()[0] for x in SPAN.split(", ")]


def compare_windows(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Runs of repeated windows within each anchor; equal windows must be in the same frame."""
    rows = rows[rows["anchor"].duplicated(keep=False)].sort_values(["none", "id", "text_key", "word"], ignore_index=True)
    if not len(rows):
        return pd.DataFrame(columns=NAMES)
    doc_of = np.cumsum(_breaks(*(rows[c].to_numpy() for c in ("none", "id", "text_key"))))
    counts = rows["windows"].map(len).to_numpy() // 4
    owner = np.repeat(np.arange(len(rows)), counts)
    word = rows["word"].to_numpy()[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = rows["anchor"].to_numpy().view(np.uint64)[owner] * _STEP + np.frombuffer(b"".join(rows["windows"]), "<u4")
    order = np.argsort(keys, kind="stable")
    new = _breaks(keys[order])
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    first = order[new][group]
    doc, apart = doc_of[owner], word - word[first]
    # Only what other documents repeat counts, and only they lose it.
    removed = doc != doc[first]
    across = np.bincount(group, removed)[group] > 0
    # Windows that overlap the first one in the same text are no repeat; the same place in a repeated row is.
    others = removed | (apart >= least) | ((apart == 0) & (first != np.arange(len(first))))
    sizes = 1 + np.bincount(group, others).astype(np.int64)[group]
    kept = np.flatnonzero(across & (others | (first == np.arange(len(first)))))
    if not len(kept):
        return pd.DataFrame(columns=NAMES)
    place = _unpacked(rows, counts)
    origin = doc[first]
    begins = _breaks(owner[kept], word[kept] - np.arange(len(kept)), removed[kept], origin[kept])
    at = np.flatnonzero(begins)
    low, high = kept[at], kept[np.append(at[1:], len(kept)) - 1]
    mine, source = owner[low], owner[first[low]]
    return pd.DataFrame({
        **{c: rows[c].to_numpy()[mine] for c in ("none", "id", "text_key")},
        "line": place[2, low], "start": place[0, low], "stop": place[1, high],
        "word": word[low], "n_words": word[high] - word[low] + least,
        "first_none": rows["none"].to_numpy()[source], "first_id": rows["id"].to_numpy()[source],
        "group_size": np.maximum.reduceat(sizes[kept], at), "removed": removed[low],
    })[NAMES]


def join_spans(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """Join runs of words that go on in the next anchor, and leave out spans that lie within others.

    Rows with ``word`` -1 are spans that are whole already.
    """
    text = ["none", "id", "text_key"]
    # Repeated rows of the table have equal spans; each row keeps its own.
    rows = rows.assign(copy=rows.groupby([*text, "word", "start", "removed", "first_none", "first_id"]).cumcount())
    key = [*text, "copy", "removed", "first_none", "first_id"]
    rows = rows.sort_values([*key, "word"], ignore_index=True)
    word, after = rows["word"].to_numpy(), (rows["word"] + rows["n_words"]).to_numpy() - least + 1
    begins = _breaks(*(rows[c].to_numpy() for c in key)) | (word < 0)
    begins[1:] |= (word[1:] != after[:-1]) | (word[:-1] < 0)
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(rows)) - 1
    out = rows.iloc[at].reset_index(drop=True)
    out["stop"] = rows["stop"].to_numpy()[last]
    out["n_words"] = np.where(word[at] < 0, out["n_words"], after[last] + least - 1 - word[at])
    out["group_size"] = np.maximum.reduceat(rows["group_size"].to_numpy(), at)
    # A span goes if a removed one, or one that stays like itself, covers it.
    out = out.sort_values([*text, "copy", "start", "stop", "removed"], ascending=[True] * 5 + [False, False], ignore_index=True)
    by = [out[c] for c in (*text, "copy")]
    covered = np.zeros(len(out), bool)
    for stays in (False, True):
        ends = out["stop"].where(out["removed"] | stays, -1)
        reach = ends.groupby(by).cummax().groupby(by).shift(fill_value=-1)
        covered |= (reach >= out["stop"]).to_numpy() & (~out["removed"].to_numpy() | (not stays))
    return out.loc[~covered, NAMES]


def repeated_runs(texts: DataFrame, least: int, more: DataFrame | None = None) -> DataFrame:
    """Longest runs of ``least`` words or more that several ``texts (none, id, text_key, text)`` hold.

    ``more`` are further spans in the same columns, with ``word`` -1.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1
            for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                found = anchored_windows(batch.slice(low, high - low), least)
                if found is not None:
                    yield found

    schema = "none boolean, id bigint, text_key bigint, anchor bigint, word int, windows binary, low binary, high binary"
    tasks = 1 + (texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // TASK_CHARS
    found = (
        texts.mapInArrow(anchors, schema)
        .groupBy(F.pmod("anchor", F.lit(tasks)))
        .applyInPandas(lambda rows: compare_windows(rows, least), SPAN)
    )
    spans = found if more is None else found.unionByName(more)
    return spans.groupBy(F.pmod("text_key", F.lit(tasks))).applyInPandas(lambda rows: join_spans(rows, least), SPAN)
