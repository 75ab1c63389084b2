"""Main text of web pages, chosen by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks.  Each block is described by
its tag path and its words, both hashed, and a few measures.  A bidirectional
LSTM, written in numpy, labels every block as main text or not, knowing the
blocks before and after it.  It is trained on pages that a small grammar of
page layouts writes, where the label of every block is known.
"""

from __future__ import annotations

import html
import math
import random
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags whose content is never text.
SILENT = "script style template noscript svg math iframe object canvas"
#: Tags with content that can stand in a head, and tags without.
HEAD_FULL = "script style template noscript noframes title"
HEAD_VOID = "base basefont bgsound link meta"
#: Tags that begin a new block.
BLOCK = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea "
    "tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open tag of the key ends at a tag of the value.
ENDS = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

NAME_END = r"(?=[\s/>])"
ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+"
COMMENT = r"<!--.*?(?:-->|\Z)"
#: A head ends at its closing tag, or before the first text or tag that can't stand in it.
HEAD = (
    rf"<head{NAME_END}[^>]*>(?:\s++|{COMMENT}|"
    + "|".join(rf"<{tag}{NAME_END}[^>]*>.*?(?:</{tag}\s*>|\Z)" for tag in HEAD_FULL.split())
    + rf"|<(?:{HEAD_VOID.replace(' ', '|')}){NAME_END}(?:{ATTRIBUTES}(?:>|\Z)|[^>]*>)|<[!?][^>]*>|</(?!(?:head|body|html|br)\b)[^>]*>)*+(?:</head\s*>)?"
)
TOKENS = re.compile(
    rf"{COMMENT}|{HEAD}|<(?:svg|math){NAME_END}{ATTRIBUTES}(?<=/)>"
    rf"|<({SILENT.replace(' ', '|')}){NAME_END}[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[/!?a-z][^>]*(?:>|\Z)",
    re.S | re.I,
).finditer
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I).finditer
PARTS = re.compile(r"[A-Z]?[a-z]+").findall

PATH, WORD, MEASURES = 96, 32, 5
WIDTH = PATH + WORD + MEASURES


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space as single spaces."""
    page = page or ""
    found: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                found.append(Block(text, open_[-1][1] if open_ else (), min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    in_link = False
    for match in TOKENS(page):
        if match.start() > at:
            pieces.append(page[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not match[2]
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCK:
            continue
        close()
        if match[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None:
                del open_[depth:]
        elif tag not in VOID:
            while open_ and tag in ENDS.get(open_[-1][0], ()):
                open_.pop()
            above = open_[-1][1] if open_ else ()
            names = [p.lower() for m in NAMES(match[4]) for p in PARTS(m[1] or m[2] or m[3] or "")] if match[4] else []
            open_.append((tag, (*above, tag, *names)))
    pieces.append(page[at:])
    close()
    return found


@lru_cache(50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH, np.float32)
    for name in path:
        h = zlib.crc32(b"path " + name.encode())
        out[h % PATH] = out[h // PATH % PATH] = 1
    return out


def features(found: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words and measures."""
    out = np.zeros((len(found), WIDTH), np.float32)
    for i, block in enumerate(found):
        words = np.fromiter(map(zlib.crc32, block.text.encode().split(b" ")), np.uint32)
        out[i, :PATH] = _path_vector(block.path)
        # No word weighs more than in a text of its own, however often it is repeated.
        out[i, PATH : PATH + WORD] = np.minimum(1, np.bincount(words % WORD, minlength=WORD) / math.sqrt(len(words))) / 3
        stops = block.text.count(".") + block.text.count(",")
        out[i, -MEASURES:] = math.log(len(words)) / 4, block.linked, min(1.0, stops / len(words) * 5), i == 0, (i + 1) / len(found)
    return out


class BlockLabeller:
    """Bidirectional LSTM with a logistic output for each block."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {
            f"{name}{way}": rng.normal(0, scale, shape).astype(np.float32)
            for way in (0, 1)
            for name, scale, shape in (("x", 0.1, (WIDTH, 4 * hidden)), ("h", 0.2, (hidden, 4 * hidden)), ("b", 0, (4 * hidden,)), ("o", 0.3, (hidden,)))
        } | {"bias": np.zeros(1, np.float32)}

    def run(self, x: np.ndarray, mask: np.ndarray, way: int) -> list[tuple]:
        """States of one direction over ``x [pages, blocks, width]``; padding leaves them unchanged."""
        w, n = self.weights, self.hidden
        fed = x @ w[f"x{way}"] + w[f"b{way}"]
        h = c = np.zeros((len(x), n), np.float32)
        steps = []
        for t in range(x.shape[1]):
            z = fed[:, t] + h @ w[f"h{way}"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * n]))
            i, f, o, g = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :], np.tanh(z[:, 3 * n :])
            m = mask[:, t, None]
            new = m * (f * c + i * g) + (1 - m) * c
            squashed = np.tanh(new)
            steps.append((h, c, i, f, o, g, squashed))
            h, c = m * (o * squashed) + (1 - m) * h, new
        return [*steps, (h,)]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        out = np.full(mask.shape, self.weights["bias"][0], np.float32)
        runs = []
        for way in (0, 1):
            turn = slice(None, None, -1 if way else 1)
            run = self.run(x[:, turn], mask[:, turn], way)
            runs.append(run)
            out += (np.stack([s[0] for s in run[1:]], 1) @ self.weights[f"o{way}"])[:, turn]
        return out, runs

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss, by backpropagation through time."""
        out, runs = self.logits(x, mask)
        w, n = self.weights, self.hidden
        error = mask * (1 / (1 + np.exp(-out)) - y) / mask.sum()
        grads = {"bias": error.sum(keepdims=True).reshape(1)}
        for way, run in enumerate(runs):
            turn = slice(None, None, -1 if way else 1)
            xs, ms, es = x[:, turn], mask[:, turn], error[:, turn]
            after = np.stack([s[0] for s in run[1:]], 1)
            grads[f"o{way}"] = np.einsum("bt,btn->n", es, after)
            dh = dc = np.zeros((len(x), n), np.float32)
            dz = np.zeros((*mask.shape, 4 * n), np.float32)
            for t in range(x.shape[1] - 1, -1, -1):
                h, c, i, f, o, g, squashed = run[t]
                m = ms[:, t, None]
                dh = dh + es[:, t, None] * w[f"o{way}"]
                inner = dc + m * dh * o * (1 - squashed**2)
                dz[:, t] = m * np.concatenate(
                    [inner * g * i * (1 - i), inner * c * f * (1 - f), dh * squashed * o * (1 - o), inner * i * (1 - g**2)], 1
                )
                dc = inner * (m * f + 1 - m)
                dh = dz[:, t] @ w[f"h{way}"].T + (1 - m) * dh
            before = np.stack([s[0] for s in run[:-1]], 1)
            grads[f"x{way}"] = np.einsum("btd,btk->dk", xs, dz, optimize=True)
            grads[f"h{way}"] = np.einsum("btn,btk->nk", before, dz, optimize=True)
            grads[f"b{way}"] = dz.sum((0, 1))
        return grads

    def label(self, pages: list[np.ndarray], at_once: int = 20_000) -> list[np.ndarray]:
        """For each page, which blocks are main text; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            group = order[-max(1, at_once // longest) :]
            del order[-len(group) :]
            x, mask = padded([pages[i] for i in group])
            found = self.logits(x, mask)[0] > 0
            for i, row in zip(group, found):
                out[i] = row[: len(pages[i])]
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), WIDTH), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)] = page
        mask[i, : len(page)] = 1
    return x, mask


#: Markup that pages use for their parts, as tag and names; the training pages draw from it.
LAYOUT = {
    "menu": "nav|ul nav|div menu|div navbar|ul menu|div navigation|nav main-menu|div breadcrumbs|div topnav",
    "header": "header|div header|div masthead|div topbar|div site-header|header site-header",
    "footer": "footer|div footer|div site-footer|div copyright|footer site-footer|div bottom",
    "sidebar": "aside|div sidebar|div widget|aside related|div related|div recommended|div rail|section more-stories",
    "notice": "div cookie-notice|div notice|div cookie|div banner|div consent|div alert|div popup|dialog",
    "advert": "div ad|div ads|div advert|div advertisement|div sponsored|div promo|aside ad|section sponsor",
    "form": "form|div subscribe|form newsletter|form search|div login|div signup",
    "comments": "div comments|section comments|div comment|ol comment-list|div replies|section discussion|div disqus",
    "share": "div share|ul social|div social-links|div author-bio|div tags|div meta",
}
MAIN = "article|main|div content|div article-body|div post|div entry-content|main content|div story|section article|div main|div text|div post-content|article post|div page"
WRAPPERS = "div wrapper|div container|div page|div layout|div site|section|div row|div"
SMALL = "home about contact login search subscribe privacy policy cookies accept terms copyright rights reserved share reply comments advertisement sponsored related read more sign up email menu".split()


def training_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """Blocks of a made-up page with their labels."""

    def sentence(least: int, most: int, small: bool = False) -> str:
        words = ["".join(rng.choices("abcdefghilmnoprstuvé", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most))]
        if rng.random() < 0.05:  # filler
            words = rng.choices(words[:2], k=len(words))
        if small:
            words = [rng.choice(SMALL) if rng.random() < 0.4 else w for w in words]
        text = " ".join(w + rng.choice([".", ","]) * (rng.random() < 0.12) for w in words)
        return text.capitalize() + "." * (rng.random() < 0.7)

    # Many pages name their parts by words that say nothing here: another language, a framework, or none at all.
    foreign = rng.random() < 0.35
    aliases: dict[str, list[str]] = {}

    def unknown() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvwz", k=rng.randint(2, 10)))

    def names(markup: str) -> tuple[str, ...]:
        tag, _, rest = markup.partition(" ")
        if not foreign:
            return (tag, *PARTS(rest), *[unknown() for _ in range(rng.choice([0, 0, 0, 1, 2]))])
        if markup not in aliases:
            aliases[markup] = [unknown() for _ in range(rng.choice([0, 1, 1, 2, 3]))]
        return (tag, *aliases[markup])

    found: list[Block] = []
    labels: list[bool] = []

    def part(kind: str, above: tuple[str, ...]) -> None:
        path = above + names(rng.choice(LAYOUT[kind].split("|")))
        listed = kind in ("menu", "share") or rng.random() < 0.25
        for _ in range(rng.randint(2, 8) if listed else rng.randint(1, 4)):
            inner = ("ul", "li") if listed and path[0] != "ul" else ("li",) if listed else rng.choice([(), (), ("p",), ("div",), ("h3",), ("span",)])
            long = kind in ("comments", "sidebar", "advert", "notice", "footer") and not foreign
            text = sentence(1, 3, True) if listed else sentence(2, 60 if kind == "comments" else 25 if long else 8, foreign or rng.random() < 0.5)
            found.append(Block(text, path + inner, float(listed or rng.random() < (0.6 if foreign else 0.2))))
            labels.append(False)

    body = ("html", "body")
    for _ in range(rng.randint(0, 2)):
        body += names(rng.choice(WRAPPERS.split("|")))
    top = [kind for kind in ("notice", "header", "menu", "advert", "form") if rng.random() < (0.75 if kind == "menu" else 0.35)]
    # Some pages, such as those of wikis, hold the article first and all else after it.
    late = rng.random() < 0.2
    for kind in [] if late else top:
        part(kind, body)
    if rng.random() < 0.25:
        part("sidebar", body)
    main = body + names(rng.choice(MAIN.split("|")))
    if rng.random() < 0.2:
        main += names(rng.choice(MAIN.split("|")))
    if rng.random() < 0.85:
        found.append(Block(sentence(1, 30), main + (("header",) if rng.random() < 0.1 else ()) + (rng.choice(["h1", "h1", "h2"]),), 0.0))
        labels.append(True)
    for _ in range(rng.choice([1, 1, 2, 3, 4, 6, 9, 14])):
        inner = rng.choice([("p",)] * 9 + [("h2",), ("blockquote", "p"), ("ul", "li"), ("div",), (), ("pre",), ("table", "tr", "td"), ("figure", "figcaption")])
        found.append(Block(sentence(1, rng.choice([3, 12, 60, 120])), main + inner, float(rng.random() < 0.1) * rng.random()))
        labels.append(True)
        if rng.random() < 0.06:
            part(rng.choice(["advert", "share", "sidebar", "form", "notice"]), main)
    for kind in ("share", "comments", "sidebar", "form", "advert"):
        # Without names, nothing tells a reader's comment from the article.
        if rng.random() < 0.3 and not (foreign and kind == "comments"):
            part(kind, main if rng.random() < 0.3 else body)
    for kind in top if late else []:
        part(kind, body)
    if rng.random() < 0.85:
        part("footer", body)
    return found, labels


@lru_cache(1)
def trained_labeller(pages: int = 4000, rounds: int = 8, seed: int = 11) -> BlockLabeller:
    """The labeller after training on ``pages`` made-up pages; the same every time."""
    rng = random.Random(seed)
    made = [training_page(rng) for _ in range(pages)]
    data = sorted(((features(found), np.array(labels, np.float32)) for found, labels in made), key=lambda p: len(p[1]))
    model = BlockLabeller()
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    batches = [data[i : i + 50] for i in range(0, pages, 50)]
    step = 0
    for done in range(rounds):
        rng.shuffle(batches)
        for batch in batches:
            step += 1
            x, mask = padded([p[0] for p in batch])
            y = np.zeros_like(mask)
            for i, (_, labels) in enumerate(batch):
                y[i, : len(labels)] = labels
            rate = 0.02 * (1 - done / rounds)
            for k, g in model.gradients(x, mask, y).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                model.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(pages: list[str | None], model: BlockLabeller) -> list[str]:
    found = [blocks(p) for p in pages]
    chosen = model.label([features(b) for b in found])
    return [" ".join(b.text for b, keep in zip(page, kept) if keep) for page, kept in zip(found, chosen)]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null page, or one without main text, gives the empty text.  Pages may be
    cut off anywhere.  Rows that repeat each get their row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller())

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + 500] for i in range(0, len(texts), 500)]
            yield pd.Series([t for part in parts for t in main_texts([None if pd.isna(p) else p for p in part], shared.value)], dtype=object)

    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
