"""Passages that repeat across documents, verbatim or nearly.

Runs of many words that repeat verbatim are found wherever they begin and
however their lines break.  For near repeats, lines of many words are
sketched by MinHash.  Those that share a band of their sketch are compared by
the exact Jaccard similarity of their word shingles; linked lines form groups,
which stay in one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastespark.functions.storage import cut_lineage
from tastespark.llm.components import connected_components
from tastespark.llm.runs import repeated_runs

#: Paragraphs compared in one task; larger buckets are compared block by block.
BLOCK = 4000
#: Lines that are compared with each other.
BUCKET = ["band", "key", "i", "j"]
#: Shingles sketched at once, of as many documents as it takes.
SKETCHED = 30_000


def tune_bands(similarity: float, recall: float = 0.995, most: int = 8) -> tuple[int, int]:
    """Bands and rows per band that find pairs at ``similarity`` with ``recall``.

    The longest rows, hence the fewest chance collisions, that at most ``most`` bands allow.
    """
    rows = 1
    bands = 1
    for r in range(1, 16):
        needed = math.ceil(math.log(1 - recall) / math.log(1 - similarity**r)) if similarity < 1 else 1
        if needed > most:
            break
        rows, bands = r, needed
    return bands, rows


def shingle_hashes(words: list[bytes], shingle: int = 5) -> list[int]:
    """Hashes of all runs of ``shingle`` words; a shorter paragraph is one run."""
    line = b" ".join(words)
    size = min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    return [digest(line[i:j]) for i, j in zip(starts.tolist(), ends[size - 1 :].tolist())]


def band_keys(hashes: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band for each paragraph; ``starts`` are the first hashes of the paragraphs."""
    seeds = np.random.default_rng(7).integers(1, 1 << 63, (bands * rows, 2), np.uint64)
    keys = np.zeros((len(starts), bands), np.uint64)
    for k, (a, b) in enumerate(seeds):
        low = np.minimum.reduceat((hashes ^ b) * (a | np.uint64(1)), starts)
        band = k // rows
        keys[:, band] = (keys[:, band] ^ (low >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    return keys


def paragraphs(text: str | None, least: int) -> Iterator[tuple[int, int, int, list[bytes]]]:
    """Start, length in characters, line number and lower-cased words of lines with ``least`` words or more."""
    at = 0
    for number, line in enumerate((text or "").split("\n")):
        words = line.encode().lower().split()
        if len(words) >= least:
            yield at, len(line), number, words
        at += len(line) + 1


def link_similar(sets: list[frozenset], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity reaches ``similarity``.

    A set is compared only with those not reached yet, so a tight group takes
    one round, and no component is split.
    """
    links, waiting = [], list(range(len(sets)))
    while waiting:
        queue = [waiting.pop()]
        while queue and waiting:
            here = queue.pop()
            mine, left = sets[here], []
            for other in waiting:
                both = len(mine & sets[other])
                if both >= similarity * (len(mine) + len(sets[other]) - both):
                    links.append((here, other))
                    queue.append(other)
                else:
                    left.append(other)
            waiting = left
    return links


def repeated_passages(docs: DataFrame, least_words: int = 50, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Every occurrence of a passage that more than one document of ``docs`` holds.

    A passage is a run of ``least_words`` words or more that repeats verbatim,
    across lines or within them, or a line of as many words that repeats nearly.
    Columns: ``doc_id``, ``line`` (from 0) where it begins, ``start`` and
    ``length`` in characters, ``n_words``, ``first_doc_id`` (the document that
    keeps it), ``group_size`` (occurrences; the most of any part) and
    ``removed``.  Case of A-Z and white space don't matter.  Passages of one
    document may overlap if their first occurrences are in different documents.
    The first document keeps all its occurrences, and the others lose theirs;
    null ids come last, and rows that repeat an id and text are one document.
    What only one document repeats is left alone.  Null and short texts have no
    passage; documents without a shared one have no row.
    """
    bands, rows = tune_bands(similarity)

    def sketched(found: list[tuple], hashes: list[int], starts: list[int]) -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["none", "id", "text_key", "line", "start", "length", "n_words", "digest"])
        out["bands"] = list(band_keys(np.array(hashes, np.uint64), np.array(starts), bands, rows).view(np.int64))
        return out

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, hashes, starts = [], [], []
        for frame in batches:
            for *name, text in zip(frame["none"], frame["id"], frame["text_key"], frame["text"]):
                for at, length, number, words in paragraphs(text, least_words):
                    starts.append(len(hashes))
                    hashes += shingle_hashes(words, shingle)
                    found.append((*name, number, at, length, len(words), xxhash.xxh128_digest(b" ".join(words))))
                if len(hashes) >= SKETCHED:
                    yield sketched(found, hashes, starts)
                    found, hashes, starts = [], [], []
        if found:
            yield sketched(found, hashes, starts)

    schema = "none boolean, id bigint, text_key bigint, line int, start int, length int, n_words int, digest binary"
    name = F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key")
    texts = docs.select(*name, "text").filter(F.length("text") >= 2 * least_words - 1)
    seen = cut_lineage(texts.mapInPandas(_gather(sketch), schema + ", bands array<bigint>"))
    distinct = seen.groupBy("digest").agg(F.first("bands").alias("bands"), F.count(F.lit(1)).alias("n"))
    members = distinct.select("digest", F.posexplode("bands").alias("band", "key"))
    # Buckets with the same members in several bands are compared once.
    buckets = members.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("members")
    ).filter("size > 1")
    chosen = buckets.groupBy("size", "members").agg(F.min(F.struct("band", "key")).alias("b")).select("b.*", "size")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(other, mine).alias("i"), F.greatest(other, mine).alias("j")))
    dealt = cut_lineage(
        members.join(chosen.withColumn("blocks", blocks), ["band", "key"])
        .select("digest", "band", "key", F.inline(pairs))
    )

    def texts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = [
                (xxhash.xxh128_digest(line := b" ".join(words)), line.decode())
                for text in frame["text"] for *_, words in paragraphs(text, least_words)
            ]
            if found:
                yield pd.DataFrame(found, columns=["digest", "words"])

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(BUCKET, ignore_index=True)
        edges = np.flatnonzero(np.append((frame[BUCKET] != frame[BUCKET].shift()).any(axis=1), True)).tolist()
        names, words, links = frame["digest"].tolist(), frame["words"].tolist(), []
        for low, high in zip(edges, edges[1:]):
            sets = [frozenset(shingle_hashes(w.encode().split(), shingle)) for w in words[low:high]]
            links += [(names[low + i], names[low + j]) for i, j in link_similar(sets, similarity)]
        return pd.DataFrame(links, columns=["a", "b"])

    wanted = dealt.select("digest").distinct()
    lines = texts.mapInPandas(_gather(texts_of), "digest binary, words string")
    words = lines.join(wanted, "digest", "left_semi").groupBy("digest").agg(F.first("words").alias("words"))
    # Most buckets hold two lines, so a task compares many buckets.
    together = F.pmod(F.xxhash64(*BUCKET), F.lit(1 + dealt.count() // (BLOCK // 2)))
    links = dealt.join(words, "digest").groupBy(together).applyInPandas(verify, "a binary, b binary")
    reached = connected_components(links).withColumnRenamed("node", "digest")
    repeated = distinct.select("digest", "n").join(reached, "digest", "left").filter("n > 1 or root is not null")
    rooted = cut_lineage(seen.drop("bands").join(repeated.select("digest", F.coalesce("root", "digest").alias("root")), "digest"))
    document = F.struct("none", "id", "text_key")
    groups = rooted.groupBy("root").agg(
        F.min(document).alias("first"), F.max(document).alias("last"), F.count(F.lit(1)).alias("group_size")
    ).filter("first != last")
    near = rooted.join(groups, "root").select(
        "none", "id", "text_key", "line", "start", (F.col("start") + F.col("length")).alias("stop"), F.lit(-1).alias("word"), "n_words",
        F.col("first.none").alias("first_none"), F.col("first.id").alias("first_id"), "group_size", (document != F.col("first")).alias("removed"),
    )
    return repeated_runs(texts, least_words, near).select(
        F.when(~F.col("none"), F.col("id")).alias("doc_id"), "line", "start", (F.col("stop") - F.col("start")).alias("length"), "n_words",
        F.when(~F.col("first_none"), F.col("first_id")).alias("first_doc_id"), "group_size", "removed",
    )


def _gather(function, size: int = 5000):
    """Let a generator of many small frames yield fewer, larger ones."""

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for frame in function(batches):
            held.append(frame)
            rows += len(frame)
            if rows >= size:
                yield pd.concat(held, ignore_index=True)
                held, rows = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return gathered
