"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastespark.llm import (
    bpe, components, exact_dedup, html_text, language, mixing, passages, quality, runs, sharding, simhash, toxicity,
)

SPACES = r"[\x20\x09-\x0D]+"
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, _part string"


def made_up(seed: int = 1) -> list[tuple]:
    """Made-up documents: copies, near copies, nulls, ties, repeated rows and one long text."""
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(pool, k=rng.choice([3, 12, 60, 130]))) for _ in range(60)]
    texts += [texts[2], texts[2].replace(" ", "\n "), texts[3] + " x", None, "", "  \t", "1 2 3", "a\nb\na\nb", " ".join(["go"] * 50)]
    texts += [" ".join(rng.choices(pool, k=9000)) + " ".join("x" * 3000)]
    rows = [(i, t, ["en", "de", None][i % 3], ["s2", "s1", None, "S"][i * i % 4], None, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[6], None, None, None, "", ""), (None, None, None, None, None, "", ""), (7, "other text", "en", "s1", 1, "", "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_tiktoken_whatever_the_chunks(spark, docs):
    ranks = bpe.share_ranks(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = bpe.Tokenizer(file.read())
    want = Counter((r[0], np.array(tokenizer.encoding.encode_ordinary(r[1] or ""), "<u4").tobytes()) for r in made_up())
    for chunk, overlap in ((1 << 16, 512), (5000, 20)):
        got = bpe.encode_documents(docs, ranks, chunk, overlap).collect()
        assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == want
    both = bpe.encode_documents(docs, ranks, 5000, 20, decode=True)
    assert Counter((r["doc_id"], bytes(r["decoded"])) for r in both.collect()) == Counter((r[0], (r[1] or "").encode()) for r in made_up())
    assert both.filter(bpe.decode_ids(both["ids"], ranks) != both["decoded"]).count() == 0
    assert all(tokenizer.decode(ids) == (r[1] or "").encode() for r in made_up()[:9] for i, ids in want if i == r[0] != 7)


def test_blank_line_before_a_chunk_boundary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = bpe.Tokenizer(file.read())
    for blank in ("\n\n", "\n \n", " " * 9):
        text = ("word " * bpe.CHUNK)[: bpe.CHUNK - len(blank) - 1] + "." + blank + "foo bar " * 9000
        pieces = [text[at : at + bpe.CHUNK + bpe.OVERLAP] for at in range(0, len(text), bpe.CHUNK)]
        assert bpe.stitch([bpe.chunk_ends(tokenizer, p, bpe.CHUNK, bpe.OVERLAP) for p in pieces]) == tokenizer.encode(text)


def test_quality_measures(docs, none):
    want = Counter()
    for r in made_up():
        w = WORDS(r[1] or "")
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r[1] or "").split("\n") if WORDS(x)]
        want[r[0], len(w), sum(map(len, w)), 0, len(lines) - len(set(lines)), len(repeated)] += 1
    got = quality.judge_documents(docs).collect()
    assert Counter(tuple(r[:6]) for r in got) == want
    assert quality.judge_documents(none).count() == 0
    found = {(r["policy"], r["rule"]): r for r in quality.ablations(quality.rule_ledger(docs)).collect()}
    assert found["base", "few_words"]["failed"] == sum(n for k, n in want.items() if k[1] < 20)


def test_mix_reaches_targets(docs, none):
    rows = mixing.mixed_word_counts(docs).collect()
    assert len(rows) == len(made_up())
    total = sum(len(WORDS(r[1] or "")) for r in made_up())
    by_source = defaultdict(list)
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_source[r["source_size"]].append(r)
    assert abs(sum(g[0]["target"] for g in by_source.values()) - total) < 1e-6 * total
    for size, group in by_source.items():
        assert group[0]["target"] <= 3 * size + 1e-6
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 2 * max(r["size"] for r in group)
    assert mixing.mixed_word_counts(none).count() == 0
    assert mixing.mixed_rows(docs).columns == docs.columns


def test_exact_repeats(docs, none):
    groups = defaultdict(list)
    for r in made_up():
        groups[re.sub(SPACES, " ", r[1] or "")].append(r[0])
    want = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        for k, i in enumerate(ids):
            want[i, first, len(ids), i == first and i not in ids[:k], hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.mark_repeats(docs).collect())) == want
    assert exact_dedup.drop_repeats(docs).count() == len(groups)
    assert exact_dedup.mark_repeats(none).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    digests = np.random.default_rng(0).integers(0, 1 << 63, (5000, 4), np.uint64)
    sizes, bits = exact_dedup.perfect_hash(digests[:4000])
    slots = exact_dedup.find_slots(digests, sizes, bits)
    assert sorted(slots[:4000]) == list(range(4000))
    held = digests[:4000][np.argsort(slots[:4000])]
    assert not (held[slots[4000:]] == digests[4000:]).all(axis=1).any()


def test_simhash_components(docs, none):
    prints = [(r[0], simhash.text_fingerprint(r[1])) for r in made_up()]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints):
            if (a ^ b).bit_count() <= 4:
                group = [group[i] if g == group[j] else g for g in group]
    first = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    want = Counter((d, f"{f:016x}", first[g]) for (d, f), g in zip(prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == want
    assert simhash.near_duplicates(none).count() == 0


def test_trie_join_equals_brute_force():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    keys = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(8, 64, 6, np.uint64)) for c in centres for _ in range(4)]))
    labels = simhash.trie_components(keys, 8, 4)
    near = (np.bitwise_count(keys[:, None] ^ keys) <= 4) & (keys[:, None] >> np.uint64(56) == keys >> np.uint64(56))
    want = components.join_labels(np.arange(len(keys)), *np.nonzero(near))
    assert (labels == want).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 31)], "a long, b long")
    found = dict(map(tuple, components.connected_components(links).collect()))
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_shards(docs, none):
    rows = sharding.shard_documents(docs).collect()
    assert Counter(r["size"] for r in rows) == Counter(len((r[1] or "").encode()) + 1 for r in made_up())
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.shard_documents(none).count() == 0


def test_repeated_passages(spark, none):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    shared = rng.sample(words, 60)
    near = [*shared[:30], "changed", *shared[31:]]
    rows = [(1, "top\n" + " ".join(shared)), (2, " ".join(near) + "\nend"), (3, " ".join(rng.sample(words, 60))), (4, None), (5, " ".join(shared[:20])), (None, " ".join(shared))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["line"], r["first_doc_id"], r["removed"]) for r in found} == {(1, 1, 1, False), (2, 0, 1, True), (None, 0, 1, True)}
    assert passages.repeated_passages(none).count() == 0


def test_documents_are_sketched_together(spark, monkeypatch):
    rng = random.Random(21)
    docs = [(i, " ".join(f"w{rng.randrange(900)}" for _ in range(60))) for i in range(40)]
    calls, real = spark.sparkContext.accumulator(0), passages.band_keys

    def counted(*args):
        calls.add(1)
        return real(*args)

    monkeypatch.setattr(passages, "band_keys", counted)
    assert passages.repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)).count() == 0
    assert calls.value == 1


def test_lowest_places_are_the_first_of_equals():
    values = np.random.default_rng(5).integers(0, 6, 200).astype(np.uint64)
    for size in (1, 2, 7, 26, 200):
        want = [at + int(values[at : at + size].argmin()) for at in range(len(values) - size + 1)]
        assert runs.lowest_places(values, size).tolist() == want


def test_repeated_runs_across_and_within_lines(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(100_000)]
    shared = rng.sample(words, 51)

    def other(n):
        return " ".join(rng.sample(words, n))

    whole = " ".join(shared)
    broken = " ".join(shared[:20]) + "\n" + " ".join(shared[20:]).upper()
    rows = [(1, f"é {other(70)} {whole} {other(80)}"), (2, f"{other(9)}\n{other(30)} {broken} {other(5)}"), (3, f"{other(60)} {' '.join(shared[:49])} {other(60)}"), (4, "go " * 70)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["line"], r["n_words"], r["first_doc_id"], r["group_size"], r["removed"]) for r in found} == {(1, 0, 51, 1, 2, False), (2, 1, 51, 1, 2, True)}
    texts = dict(rows)
    assert sorted(texts[r["doc_id"]][r["start"] : r["start"] + r["length"]] for r in found) == sorted([whole, broken])


def test_repeats_within_one_document_stay(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(100_000)]
    verse, shared = " ".join(rng.sample(words, 60)), " ".join(rng.sample(words, 55))
    between = [" ".join(rng.sample(words, 20)) for _ in range(4)]
    rows = [(1, f"{verse}\n{between[0]}\n{verse}"), (2, f"{shared}\n{between[1]}\n{shared}"), (3, f"{between[2]} {shared}\n{between[3]}"), (1, f"{verse}\n{between[0]}\n{verse}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["removed"]) for r in found) == [(2, 0, False), (2, 2, False), (3, 0, True)]


def test_shared_words_equal_brute_force(spark):
    # Made-up texts that share, shift and repeat stretches of various lengths.
    rng = random.Random(12)
    pool = [f"w{i}" for i in range(5000)]
    parts = [rng.sample(pool, k) for k in (12, 30, 49, 50, 51, 80, 140)]
    texts = [[w for part in rng.choices(parts, k=4) for w in (*part, *rng.sample(pool, rng.choice([0, 1, 9])))] for _ in range(12)]
    texts += [rng.sample(pool, 200), ["go"] * 120, ["go"] * 70, []]
    rows = [(i, " ".join(w + rng.choice(["", "", "\n"]) for w in words)) for i, words in enumerate(texts)]
    holders = defaultdict(set)
    for i, words in enumerate(texts):
        for at in range(len(words) - 49):
            holders[tuple(words[at : at + 50])].add(i)
    want = {
        (i, at + k) for i, words in enumerate(texts) for at in range(len(words) - 49)
        if min(holders[tuple(words[at : at + 50])]) < i for k in range(50)
    }
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), similarity=1.0)
    got = set()
    for r in found.filter("removed").collect():
        before = len(WORDS(rows[r["doc_id"]][1][: r["start"]]))
        got |= {(r["doc_id"], before + k) for k in range(r["n_words"])}
    assert want and got == want


def test_language_model_ignores_partitioning(spark):
    rng = random.Random(6)
    rows = [(i, "".join(rng.choices(("abcde ", "defgh ")[i % 2], k=90)), ("aa", "bb")[i % 2]) for i in range(200)] + [(200, None, "cc"), (201, "abc", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    one, many = (language.train_language_model(table.repartition(n), per_language=40) for n in (1, 9))
    assert one.languages == many.languages == ["aa", "bb"]
    assert (one.log_probs == many.log_probs).all() and (one.log_prior == many.log_prior).all()


def test_languages(spark, none):
    # Made-up languages that differ in their letters.
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, "".join(rng.choices(letters[lang] + " ", k=200)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100, None, "aa"), (101, "12 34", None), (None, "aabb aacc", None)]
    found = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:80])
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und" and found[None]["lang_pred"] == "aa"
    assert language.identify_languages(none).count() == 0


def test_unlabelled_texts_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "12 34", None), (3, None, "en"), (4, "été", None), (5, "", None)]
    kept = language.known_language_only(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in kept} == {1, 4}


def test_toxic_clauses():
    lexicon = toxicity.Lexicon(stems={"zor": 5.0})

    def weight(text):
        return toxicity.text_features(text, lexicon)[2]

    assert weight("you are an idiot") > weight("an idiot") > weight("she is not an idiot") > 0
    assert weight("i will hurt you") > 0 == weight("the shoes hurt")
    assert weight("zorgly thing") > 0 == weight(None) == weight("a clear day")


def test_toxicity_learns_stems(spark, none):
    # Made-up words: texts with words that begin with "qux" are labelled toxic.
    rng = random.Random(5)
    rows = []
    for i in range(240):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
        if i % 4 == 0:
            words[5::9] = [f"qux{w}" for w in words[5::9]]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_documents(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found)
    assert toxicity.score_documents(none, table.select("doc_id", "toxic")).count() == 0


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body><header class=site-header>Site</header>"
        "<nav><ul><li><a href=/a>Home</a></li><li><a href=/b>About</a></li></ul></nav><div class='content'><h1>A &amp; B</h1>"
        "<p>First   <b>long</b>er paragraph, with a few words in it.</p><p>Second paragraph of the article, also with words.</p></div>"
        "<div class='comments'><p>Reader wrote this.</p></div><aside class=related>More stories</aside><footer>&copy; Site</footer></body></html>"
    )
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, "u", page[: page.index("Second")])]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    first = "A & B First longer paragraph, with a few words in it."
    assert found == {1: f"{first} Second paragraph of the article, also with words.", 2: "", 3: "", 4: first}


FACTS = [
    "The river rises in the northern hills and flows for ninety miles to the sea. It was first mapped in 1820, when surveyors followed it upstream.",
    "Several towns lie along its banks, and most of them grew from mills. Salmon returned in the nineties after the water had been cleaned.",
]
ANGABEN = [
    "Der Fluss entspringt in den Bergen und fließt nach neunzig Meilen ins Meer. Er wurde 1820 zum ersten Mal vermessen.",
    "An seinen Ufern liegen mehrere Städte, die meisten entstanden aus Mühlen. Seit das Wasser wieder sauber ist, gibt es auch Lachse.",
]


# Made-up pages in which class names are those of a wiki, German, generated, or absent.
@pytest.mark.parametrize("page, text", [
    (
        "<body class='mediawiki ltr'><div id=mw-page-base></div><div id=content class=mw-body role=main><h1 id=firstHeading>River</h1>"
        "<div id=bodyContent><div id=mw-content-text><div class=mw-parser-output><p>{0}</p><h2>Towns</h2><p>{1}</p></div></div></div></div>"
        "<div id=mw-navigation><ul><li><a href=/>Main page</a></li><li><a href=/r>Random article</a></li><li><a href=/l>Log in</a></li></ul></div>"
        "<div id=footer><ul><li><a href=/p>Privacy policy</a></li><li><a href=/t>Terms of use</a></li></ul></div>",
        ["River", FACTS[0], "Towns", FACTS[1]],
    ),
    (
        "<body><div class=kopfzeile><a href=/>Startseite</a></div><div class=menue><ul><li><a href=/a>Aktuelles</a></li><li><a href=/b>Kontakt</a></li>"
        "<li><a href=/c>Über uns</a></li></ul></div><div class=inhalt><h1>Der Fluss</h1><p>{0}</p><p>{1}</p></div>"
        "<div class=fusszeile><a href=/i>Impressum</a> <a href=/d>Datenschutz</a></div>",
        ["Der Fluss", *ANGABEN],
    ),
    (
        "<body><div id=root><div class=css-1x9f><ul class=css-77a><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul></div>"
        "<div class=css-8zk2><h1 class=css-q1>River</h1><p class=css-p0>{0}</p><p class=css-p0>{1}</p></div>"
        "<div class=css-f3>Copyright 2020. All rights reserved.</div></div>",
        ["River", *FACTS],
    ),
    ("<body><div><a href=/>Home</a> <a href=/b>Contact</a></div><div><h1>River</h1><p>{0}</p><p>{1}</p></div><div><a href=/i>Privacy</a></div>", ["River", *FACTS]),
])
def test_main_text_under_unknown_names(page, text):
    filled = page.format(*(ANGABEN if ANGABEN[0] in text else FACTS))
    assert html_text.main_texts([filled], html_text.trained_labeller()) == [" ".join(text)]


def test_main_text_of_an_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert html_text.extract_text(table).collect() == []


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><script>'<p>no</p>'</script><meta content='>'><body><p>One</p><p>Two</p>",
    "<head><!-- <p> --><link href=a></link><style>p > a {}</style><p>One</p><p>Two</p>",
    "<head><title>T</title></head><p>One <svg viewBox='0 > 1'/></p><math/><p>Two</p><svg><text>no</text></svg>",
    "<p><svg-icon name=a></svg-icon>One</p><object-list><p>Two</p></object-list><svg\nid=a><text>no</text></svg>",
    "<header>One</header><head-line><p>Two</p></head-line>",
])
def test_only_silent_content_is_dropped(page):
    assert [b.text for b in html_text.blocks(page)] == ["One", "Two"]


def test_block_labels_on_unseen_layouts():
    rng = random.Random(77)
    pages = [html_text.training_page(rng) for _ in range(200)]
    labels = html_text.trained_labeller().label([html_text.features(found) for found, _ in pages])
    assert np.concatenate([found == np.array(want) for found, (_, want) in zip(labels, pages)]).mean() > 0.98
