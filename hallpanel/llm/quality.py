"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and one bit per
failed rule; a policy is a named set of rules, applied later as a bit mask, and the effect of
leaving a rule out is read from counts per bit pattern, without another look at the texts.
All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, bind, read_table, split_words

WINDOW = 8

# Rule name -> condition under which a document fails.  A rule's bit is its place in this list;
# new rules go to the end, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "2025-1": ("few_words", "repeated_windows", "symbols"),
    "2025-2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text."""
    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(ordered, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])),
            lambda i: i.isNotNull()))
        return bind(F.array_sort(repeated), lambda starts: F.aggregate(
            F.transform(starts, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - i, F.lit(window)))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, window)))
    counted = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < window, 0).otherwise(counted)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of ``text``, as longs: ``n_words``; ``word_chars``, code
    points in words; ``n_symbols``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal
    to an earlier line; ``n_repeat_words``.  Null texts measure 0 throughout; repeated rows are
    measured each; other columns are ignored."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    in_words = bind(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    in_lines = bind(lines, lambda line: F.struct(
        F.size(line).cast("long").alias("n_lines"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")
    # The one-element generator keeps the optimizer from copying the measurements into each rule.
    return (docs.select("doc_id", F.explode(F.array(F.struct(
                in_words.alias("w"), in_lines.alias("l"), symbols.alias("n_symbols")))).alias("m"))
            .select("doc_id", "m.w.n_words", "m.w.word_chars", "m.n_symbols", "m.l.n_lines", "m.l.n_dup_lines",
                    "m.w.n_repeat_words"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """The measurements of every document and ``failed``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return measure(docs).withColumn("failed", sum(bits, F.lit(0)).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: ``n_failed`` documents, and ``n_only``, those that the policy would
    keep without this rule.  Ledger rows are first counted per bit pattern."""
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (patterns.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))


def document_quality(spark: SparkSession, root: str, policy: str = "2025-2") -> DataFrame:
    """Measurements, failure bits and the verdict of ``policy`` for every document."""
    ledger = rule_ledger(read_table(spark, root, "documents"))
    base_failed = ~passes("base")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept"), "failed")
