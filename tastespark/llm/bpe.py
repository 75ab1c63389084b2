"""Byte-level BPE: encode whole texts in parallel chunks, decode by joining bytes.

A long text is dealt out as overlapping chunks.  Each chunk is cut into
pre-tokens on its own; where two neighbours put a boundary at the same place in
their overlap, they agree from there on, and are stitched.  Every pre-token is
encoded separately, so the result is that of the text in one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastespark.llm.rows import row_key
from tastespark.llm.text import whole

#: The pre-tokens of the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters in a chunk, and by how many it reaches into the next.
CHUNK = 1 << 16
OVERLAP = 1 << 9

#: Characters that a boundary may depend on: the longest contraction.
LOOKAHEAD = 3


class Tokenizer:
    """Encoder and decoder for one rank file; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Ids of the text, each match of the split pattern encoded separately."""
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[int, Tokenizer] = {}


def _loaded(shared) -> Tokenizer:
    """The tokenizer of a broadcast rank file, built once per worker process."""
    if shared.id not in _LOADED:
        _LOADED.clear()
        _LOADED[shared.id] = Tokenizer(shared.value)
    return _LOADED[shared.id]


def share_ranks(spark, path: str | None = None):
    """Broadcast a rank file; without ``path``, the 50,256-entry one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return _Shared(spark.sparkContext.broadcast(file.read()))


class _Shared:
    """A broadcast with an id that also holds in the workers."""

    def __init__(self, broadcast):
        self.broadcast, self.id = broadcast, id(broadcast)

    @property
    def value(self) -> bytes:
        return self.broadcast.value


def chunk_ends(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> dict:
    """Ids of a chunk, with its boundaries near either end as (place, ids before it)."""
    found = tokenizer.split(text)
    places = np.concatenate(([0], np.cumsum([len(p) for p in found], dtype=np.int64)))
    stop = min(np.searchsorted(places, chunk), len(found))
    start = min(np.searchsorted(places, overlap, "right"), stop)
    # White space is split by what follows it, so the joined pre-tokens must not end in it.
    while stop > start and found[stop - 1][-1].isspace():
        stop -= 1
    inner = slice(start, stop)
    # Only near the ends must the ids of each pre-token be told apart.
    pieces = [*found[: inner.start], "".join(found[inner]), *found[inner.stop :]]
    edges = np.concatenate((places[: inner.start + 1], places[inner.stop :]))
    ids = [tokenizer.encode(p) for p in pieces]
    before = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
    head = edges <= overlap
    tail = (edges >= chunk) & (edges <= len(text) - LOOKAHEAD)
    return {
        "ids": b"".join(ids),
        "head": edges[head], "head_ids": before[head],
        "tail": edges[tail] - chunk, "tail_ids": before[tail],
    }


def stitch(parts: list[dict]) -> bytes | None:
    """Ids of the text that the chunks cover, or None if two neighbours never agree."""
    out, start = [], 0
    for part, following in zip(parts, [*parts[1:], None]):
        if following is None:
            out.append(part["ids"][start:])
            break
        _, here, there = np.intersect1d(part["tail"], following["head"], return_indices=True)
        here, there = here[part["tail_ids"][here] >= start], there[part["tail_ids"][here] >= start]
        if not len(here):
            return None
        out.append(part["ids"][start : part["tail_ids"][here[0]]])
        start = following["head_ids"][there[0]]
    return b"".join(out)


def encode_documents(docs: DataFrame, ranks, chunk: int = CHUNK, overlap: int = OVERLAP, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; with ``decode`` also ``decoded``, the bytes of the ids.

    A null text counts as empty and has no ids.  Rows that repeat each get
    their row.  Texts up to ``chunk`` characters are encoded where they are
    read; of longer ones only the chunks are shuffled.  If a run without a
    boundary fills an overlap, that text is encoded in one piece.  Decoding
    here takes no second Python worker beside each encoding one.
    """
    result = "doc_id bigint, ids binary" + ", decoded binary" * decode

    def coded(doc_ids, ids: list[bytes]) -> pd.DataFrame:
        out = pd.DataFrame({"doc_id": doc_ids, "ids": ids})
        return out.assign(decoded=list(map(_loaded(ranks).decode, ids))) if decode else out

    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _loaded(ranks)
        for rows in batches:
            for at in range(0, len(rows), 1000):
                part = rows.iloc[at : at + 1000]
                yield coded(part["doc_id"], [tokenizer.encode(t) for t in part["text"]])

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _loaded(ranks)
        for rows in batches:
            for row in rows.to_dict("records"):
                found = chunk_ends(tokenizer, row["text"], chunk, overlap)
                yield pd.DataFrame([{**row, "text": row["text"][:chunk], **found}])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        copies = int((rows["k"] == 0).sum())
        parts = rows.drop_duplicates("k").sort_values("k").to_dict("records")
        ids = stitch(parts)
        if ids is None:
            ids = _loaded(ranks).encode("".join(p["text"] for p in parts))
        return coded([rows["_id"].iloc[0]] * copies, [ids] * copies)

    texts = docs.select("doc_id", whole("text").alias("text"))
    size = F.length("text")
    direct = texts.filter(size <= chunk).mapInPandas(short, result)
    starts = F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))
    chunks = (
        texts.filter(size > chunk)
        .select(*row_key(), "text", F.explode(starts).alias("k"))
        .select("_id", "_hash", "k", F.substring("text", F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    )
    places = "array<bigint>"
    schema = f"_id bigint, _hash bigint, k int, text string, ids binary, head {places}, head_ids {places}, tail {places}, tail_ids {places}"
    spread = chunks.repartition("_id", "_hash", "k").mapInPandas(ends, schema)
    return direct.unionByName(spread.groupBy("_id", "_hash").applyInPandas(join, result))


def decode_ids(ids, ranks):
    """Column of raw bytes for a column of ids; null stays null."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _loaded(ranks)
        for rows in batches:
            yield pd.Series([None if x is None else tokenizer.decode(x) for x in rows])

    return decode(ids)


def token_digests(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Per document the number of tokens, and SHA-256 digests of its ids and of the bytes they decode to."""
    encoded = encode_documents(docs, share_ranks(docs.sparkSession, rank_path), decode=True)
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
