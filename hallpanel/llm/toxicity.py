"""Toxicity scores from a weighted lexicon.

Texts are folded before matching: styled letters to plain ones, lower case, look-alike letters to their
Latin form, digits and signs that stand for letters to those letters, everything else that is no letter
to one space.  A text with accents is searched both with and without them.  An Aho-Corasick automaton finds the lexicon's terms in the folded text;
a term is a whole word or the beginning of a word.  Terms, weights and the harmless phrases that excuse a
term are learned from labelled documents.  A term's weight depends on the length of the text: the more
words, the likelier a chance hit, the less it says.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, small_batches

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁһαεικνορτυχ", "abekmhopctyxijsdhaeikvoptux", strict=True))
SUBSTITUTES = dict(zip("013457@$", "oieasta" + "s", strict=True))
# Zero-width characters vanish.
FOLDS = str.maketrans({**LOOKALIKES, **SUBSTITUTES,
                       **dict.fromkeys("­​‌‍⁠﻿", "")})
ACCENTS = re.compile("[\u0300-\u036f]+")  # as decomposed letters carry them
GAPS = re.compile(r"[\W\d_]+")
INNER_MARK = re.compile(r"(?<=[^\W\d_])!(?=[^\W\d_])")  # an exclamation mark inside a word stands for i

# Harmless phrases that hold a word which is an insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "class clown", "pond scum", "soap scum")

TOXIC_ROWS, CLEAN_ROWS = 6000, 12000  # labelled documents that a fit looks at, at most
PREFIXES = range(3, 9)                # lengths of word beginnings that can become terms
EVIDENCE = 20.0                       # log-likelihood gain of a term that is strong by itself


def fold(text: str | None) -> str:
    """Folded words between single spaces, with a space at either end."""
    plain = unicodedata.normalize("NFKC", text or "").lower().translate(FOLDS)
    return f" {GAPS.sub(' ', INNER_MARK.sub('i', plain)).strip()} "


def with_plain_form(folded: str) -> str:
    """``folded``, followed by the same without accents if it has any.  Two spaces part them."""
    if folded.isascii():
        return folded
    plain = unicodedata.normalize("NFC", ACCENTS.sub("", unicodedata.normalize("NFD", folded))).translate(FOLDS)
    return folded if plain == folded else folded + plain


@dataclass(frozen=True)
class Lexicon:
    """``terms``: folded term -> (share of toxic texts that hold it, chance hits per word of clean
    text).  ``prior``: odds of a toxic text."""

    terms: dict[str, tuple[float, float]]
    prior: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in self.terms:
            found.add_word(term, (len(term), term))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        found.make_automaton()
        return found

    def score(self, text: str | None, automaton: ahocorasick.Automaton) -> float:
        """Probability that ``text`` is toxic; that of a text without hits when it is empty."""
        folded = fold(text)
        words = folded.count(" ") - 1
        hits = [(end - size + 1, end, term) for end, (size, term) in automaton.iter(with_plain_form(folded))] if self.terms else []
        safe = [(start, end) for start, end, term in hits if term is None]
        held = {term for start, end, term in hits
                if term is not None and not any(a <= start and end <= b for a, b in safe)}
        missed = math.prod(1 - share for share, _ in self.terms.values()) if not held else 1.0
        odds = math.log(self.prior * max(missed, 1e-3))
        for term in held:
            share, rate = self.terms[term]
            odds += math.log(share / -math.expm1(-rate * max(words, 1)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def features(words: Iterable[str]) -> set[str]:
    """Terms that a text with these folded words holds."""
    out = set()
    for word in words:
        if len(word) >= PREFIXES.start:
            out.add(f" {word} ")
            out.update(f" {word[:n]}" for n in PREFIXES if n <= len(word))
    return out


def fit_lexicon(samples: Iterable[tuple[int, int, str]], prior: float, clean_weight: float = 1.0,
                min_texts: int = 3) -> Lexicon:
    """Choose terms from ``(toxic, n_words, distinct folded words)``.  ``clean_weight``: for how many clean
    texts one in ``samples`` stands, if a toxic one stands for one.

    Terms at least ten times likelier in toxic texts are taken in order of their evidence, the longer
    of equals first, if they explain ``min_texts`` toxic texts that no earlier term does (and thrice
    the clean texts that hold them), or if their evidence is strong by itself and they are no other
    form of an earlier term.
    """
    toxic, clean = [], []
    for label, n_words, words in samples:
        (toxic if label else clean).append((n_words, words))
    counts = Counter(term for _, words in toxic for term in features(words.split()))
    counts = {term: n for term, n in counts.items() if n >= min_texts}
    in_clean: Counter[str] = Counter()
    for _, words in clean:
        in_clean.update(counts.keys() & features(words.split()))
    clean_words = sum(n for n, _ in clean) + 1

    def likelier(term: str) -> float:
        return (counts[term] / len(toxic)) / ((in_clean[term] + 0.5) / (len(clean) + 1))

    ranked = sorted((term for term in counts if likelier(term) >= 10),
                    key=lambda t: (-counts[t] * math.log(likelier(t)), -len(t), t))
    wanted, holders = set(ranked), defaultdict(set)
    for i, (_, words) in enumerate(toxic):
        for term in wanted & features(words.split()):
            holders[term].add(i)
    terms: dict[str, tuple[float, float]] = {}
    words, beginnings = set(), set()  # of the terms taken so far
    explained: set[int] = set()
    for term in ranked:
        strong = counts[term] * math.log(likelier(term)) >= EVIDENCE
        starts = {term.strip()[:n] for n in range(1, len(term.strip()) + 1)}
        related = term.strip() in beginnings or not words.isdisjoint(starts)
        new, chance = len(holders[term] - explained), clean_weight * in_clean[term]
        if new >= max(min_texts, 3 * chance) or strong and not related and counts[term] >= 20 * chance:
            terms[term] = (counts[term] / (len(toxic) + 1), (in_clean[term] + 0.5) / clean_words)
            words.add(term.strip())
            beginnings |= starts
            explained |= holders[term]
    return Lexicon(terms, prior)


def copy_hash(words: list[str]) -> int:
    """The smallest hash over three-word runs, which near copies mostly share."""
    return min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))), default=0)


def _folded_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        folded = [fold(text) for text in batch["text"]]
        yield pd.DataFrame({
            "toxic": batch["toxic"], "n_words": [len(text.split()) for text in folded],
            "words": [" ".join(sorted(set(text.split()))) for text in folded],
            "copy": [copy_hash(text.split()) for text in folded]})


def phrases_around(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Each word that a term matches, once with the word before it and once with the one after it."""
    out = set()
    for end, (size, term) in automaton.iter(folded):
        if term is not None:
            start = end - size + 1
            stop = folded.index(" ", start + 1)
            before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
            out.update(folded[a + 1:b] for a, b in ((before, stop), (start, after)) if min(a, b) >= 0)
    return {phrase for phrase in out if len(phrase.split()) == 2}


def harmless_phrases(samples: DataFrame, lexicon: Lexicon, min_texts: int = 3) -> tuple[str, ...]:
    """Two-word phrases that hold a term but stand in no toxic text of ``samples (toxic, text)`` and in ``min_texts``
    or more clean ones that are no copies of each other."""
    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for toxic, text in zip(batch["toxic"], map(fold, batch["text"]), strict=True):
                if found := phrases_around(with_plain_form(text), automaton):
                    copy = copy_hash(text.split())
                    rows += [(toxic, phrase, copy) for phrase in found]
            yield pd.DataFrame(rows, columns=["toxic", "phrase", "copy"])

    if not lexicon.terms:
        return ()
    counted = samples.mapInPandas(phrases, "toxic int, phrase string, copy long").groupBy("phrase").agg(
        F.max("toxic").alias("toxic"), F.countDistinct("copy").alias("n"))
    return tuple(sorted(row["phrase"] for row in counted.where((F.col("toxic") == 0) & (F.col("n") >= min_texts)).collect()))


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit on ``docs (doc_id, text)`` with ``labels (doc_id, toxic)``; rows without a label count for
    nothing.  Terms come from at most ``TOXIC_ROWS`` toxic and ``CLEAN_ROWS`` clean labels, those with the
    smallest hashes, and one of each group of copies.  The prior comes from all labels, and clean texts
    weigh as many as they stand for, so that scores mean the same for corpora of any size.  Phrases that only clean
    texts hold excuse the terms in them."""
    small_batches(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct()
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    order = F.xxhash64(F.lit("lexicon"), "doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(TOXIC_ROWS).unionAll(
        known.where("toxic = 0").orderBy(order).limit(CLEAN_ROWS))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    samples = (texts.mapInPandas(_folded_samples, "toxic int, n_words long, words string, copy long")
               .groupBy("toxic", "copy").agg(F.min(F.struct("n_words", "words")).alias("s"))
               .select("toxic", "s.n_words", "s.words"))
    lexicon = fit_lexicon(sorted(tuple(row) for row in samples.toLocalIterator()), (n_toxic + 1) / (n_clean + 1),
                          max(1, n_clean / CLEAN_ROWS) / max(1, n_toxic / TOXIC_ROWS))
    return replace(lexicon, exceptions=(*lexicon.exceptions, *harmless_phrases(texts, lexicon)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to ``docs (text, ...)``.

    Null and empty texts get the score of a text without hits; whole texts are matched, however
    long; columns of these names are replaced.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for batch in texts:
            yield pd.Series([lexicon.score(text, automaton) for text in batch], dtype="float64")

    scored = docs.select(*kept, score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out() -> Column:
    """A third of all documents, told by their id, that no fit may look at."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a lexicon learned from the labels outside the held-out third."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs.where(~held_out()), read_table(spark, root, "labels").where(~held_out()))
    return (score_toxicity(docs.withColumn("held_out", held_out()), lexicon)
            .select("doc_id", "held_out", "score", "predicted"))
