"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document and stored as one bit next to the
measurements it used.  A policy is a named set of rules, hence a bit mask:
applying another version of a policy, or asking what one rule costs, reads the
stored bits and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastespark.llm.text import bind, whole, words

#: Words in a window that counts as repeated text.
WINDOW = 8

SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> SQL predicate over the measurements; true means that the document fails.
#: A rule's bit is its place in this list: append new rules, never reorder them.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "stutter": "100 * n_stutter_words > 20 * n_words",
    "long_words": "word_chars > 40 * n_words",
}

#: Policy versions: a document is kept if none of the named rules fails.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2": ["few_words", "repeated_words", "symbols", "repeated_lines", "stutter", "long_words"],
}


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more, the first time included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def same(x: Column, y: Column) -> Column:
            return x["h"].eqNullSafe(y["h"])

        def starts(s: Column) -> Column:
            twin = F.filter(s, lambda x, j: same(x, F.get(s, j - 1)) | same(x, F.get(s, j + 1)))
            return F.sort_array(F.transform(twin, lambda x: x["i"]))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(p - F.get(at, j - 1), F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

        found = bind(bind(placed, starts), length)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    counted = bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda w: bind(windows(w), covered))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0).cast("long")).otherwise(counted)


def rule_bits(names: list[str]) -> int:
    """The bit mask of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed_bits``.

    Words are runs of characters other than the space and code points 9 to 13.
    A null or empty text has no words, measures 0 everywhere and fails
    ``few_words``.  Rows that repeat are measured one by one; other columns of
    ``docs`` are ignored.
    """
    text = whole("text")
    split = docs.select("doc_id", text.alias("_text"), words(text).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    word_lengths = F.aggregate("_words", F.lit(0).cast("long"), lambda total, w: total + F.length(w))
    stutter = bind(F.col("_words"), lambda w: F.size(F.filter(w, lambda x, i: x.eqNullSafe(F.get(w, i - 1)))))
    measured = split.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        word_lengths.alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("_lines"),
        _repeat_words(F.col("_words")).alias("n_repeat_words"),
        stutter.cast("long").alias("n_stutter_words"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.col("_lines.n") - F.col("_lines.d")).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.col("_lines.n").cast("long").alias("n_lines"), "n_stutter_words",
    )
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_bits", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed_bits").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policies: list[str] | None = None) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule removes.

    Counts first collapse to one row per distinct bit pattern, at most
    2^rules, so further policies cost nothing more.  An empty ledger gives 0s.
    """
    patterns = ledger.groupBy("failed_bits").agg(F.count(F.lit(1)).alias("n"))
    cases = [
        F.struct(
            F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
            F.lit(rule_bits([rule])).cast("long").alias("bit"), F.lit(rule_bits(POLICIES[policy])).cast("long").alias("mask"),
        )
        for policy in policies or list(POLICIES)
        for rule in POLICIES[policy]
    ]
    table = ledger.sparkSession.range(1).select(F.inline(F.array(*cases)))
    hit = F.col("failed_bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed_bits").bitwiseAND(F.col("mask")) == F.col("bit")
    return (
        table.join(F.broadcast(patterns), hit, "left")
        .groupBy("policy", "rule")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failed"), F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("only_this"))
    )


def judge_documents(docs: DataFrame, policy: str = "2") -> DataFrame:
    """The ledger with the verdicts of the base policy and of ``policy``."""
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes(policy)).alias("kept"),
        "n_lines", "n_stutter_words", "failed_bits",
    )
