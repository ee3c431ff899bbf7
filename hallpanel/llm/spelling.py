"""Grouping of spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Every word of the
vocabulary generates the words one deletion or one replacement away and probes them against Bloom filters of
the vocabulary, one filter for each word length.  Only hits are shuffled, to a join with the vocabulary that drops
the false ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallpanel.session import run_dir

from .common import checkpointed, read_table, small_batches

# Letters: A-Z, a-z and the characters from U+00C0 to U+00FF, all of which one byte of Latin-1 holds.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint8)
# Bytes of Latin-1 to lower-case letters, and all others to spaces.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE = 5          # a form is at least so many times as frequent as its variant
COUNTS_AT_ONCE = 300_000  # words that a task counts before it hands them on
BITS_PER_WORD = 32
SHARD_BITS = 1 << 25   # a filter of 4 MB; a length with more words has several
PASS_SHARDS = 16       # filters that are broadcast together: 64 MB at most
LETTERS_AT_ONCE = 1_000_000  # letters of words that a task probes together
SALT = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: runs of letters in ``docs (text)``, A-Z in lower case, with their number of occurrences."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = (text or "").encode("latin-1", "replace").translate(FOLD).split()
                counts.update(w for w in words if len(w) >= min_letters)
                if len(counts) > COUNTS_AT_ONCE:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    def table(counts: Counter) -> pd.DataFrame:
        words = pd.Series([w.decode("latin-1") for w in counts], dtype=object)
        return pd.DataFrame({"word": words, "n": pd.Series(counts.values(), dtype="int64")})

    small_batches(docs.sparkSession)
    return (docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows of a partition by length of ``word``, many at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["word"].str.len().sum())
        if size > LETTERS_AT_ONCE:
            yield from (rows := pd.concat(held)).groupby(rows["word"].str.len())
            held, size = [], 0
    if held:
        yield from (rows := pd.concat(held)).groupby(rows["word"].str.len())


def letter_keys(length: int) -> tuple[np.ndarray, np.ndarray]:
    """A random number for every byte and, odd ones, for every place; a word's hash is the sum of their products."""
    letters = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    return letters, np.random.default_rng(2).integers(1, 1 << 62, length, np.uint64) * np.uint64(2) + np.uint64(1)


def as_letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of bytes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def hashes(letters: np.ndarray) -> np.ndarray:
    values, places = letter_keys(letters.shape[1])
    return (values[letters] * places).sum(axis=1, dtype=np.uint64)


def slots(found: np.ndarray, n_shards: int, n_blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, 64-bit block and the block's four bits for every hash."""
    mixed = (found ^ (found >> np.uint64(31))) * SALT
    mixed ^= mixed >> np.uint64(29)
    bits = np.zeros(len(mixed), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
    return (mixed >> np.uint64(24)) % np.uint64(n_shards), (mixed >> np.uint64(34)) % np.uint64(n_blocks), bits


def filter_sizes(n_words: int) -> tuple[int, int]:
    """Number of shards and of 64-bit blocks in each for the words of one length."""
    shards = math.ceil(n_words * BITS_PER_WORD / SHARD_BITS)
    return shards, math.ceil(n_words * BITS_PER_WORD / shards / 64)


def build_filters(words: DataFrame, sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """``length, shard, blocks``: the Bloom filters of ``words (word)``."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, rows in by_length(batches):
            shard, block, bits = slots(hashes(as_letters(rows["word"].tolist())), *sizes[length])
            yield pd.DataFrame({"length": length, "shard": shard.astype(np.int32), "block": block.astype(np.int32),
                                "bits": bits.view(np.int64)})

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        length, shard = int(rows["length"].iat[0]), int(rows["shard"].iat[0])
        blocks = np.zeros(sizes[length][1], np.uint64)
        np.bitwise_or.at(blocks, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"length": [length], "shard": [shard], "blocks": [blocks.tobytes()]})

    return (words.select("word").mapInPandas(place, "length int, shard int, block int, bits long")
            .groupBy("length", "shard").applyInPandas(fill, "length int, shard int, blocks binary"))


def probe(letters: np.ndarray, filters: dict, sizes: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters of the edits that the filters let pass: for words of one length, all words with one
    letter less or with one letter replaced by a later one.  The other half of the near words find them."""
    n, length = letters.shape
    values, places = letter_keys(length)
    terms = values[letters] * places
    whole = terms.sum(axis=1, dtype=np.uint64)

    def passing(found: np.ndarray, to: int) -> np.ndarray:
        shard, block, bits = slots(found, *sizes[to])
        hit = np.zeros(len(found), bool)
        for number in range(sizes[to][0]):
            if (to, number) in filters:
                own = np.flatnonzero(shard == number) if sizes[to][0] > 1 else slice(None)
                hit[own] = filters[to, number][block[own]] & bits[own] == bits[own]
        return np.flatnonzero(hit)

    if any(to == length for to, _ in filters):
        for letter in ALPHABET:
            row, at = np.nonzero(letters < letter)
            hit = passing(whole[row] - terms[row, at] + values[letter] * places[at], length)
            edits = letters[row[hit]]
            edits[np.arange(len(hit)), at[hit]] = letter
            yield row[hit], edits
    if any(to == length - 1 for to, _ in filters):
        # In a run of equal letters only the first is deleted, since all give the same word.
        row, at = np.nonzero(np.c_[np.ones(n, bool), letters[:, 1:] != letters[:, :-1]])
        before = np.c_[np.zeros(n, np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)]
        shifted = np.c_[np.zeros(n, np.uint64), np.cumsum(values[letters[:, 1:]] * places[:-1], axis=1, dtype=np.uint64)]
        hit = passing(before[row, at] + shifted[row, -1] - shifted[row, at], length - 1)
        keep = np.arange(length) != at[hit, None]
        yield row[hit], letters[row[hit]][keep].reshape(len(hit), length - 1)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of near words in ``words (word, n)``, each pair in both directions.

    ``words`` is read several times and should be a stored table of distinct words.
    """
    spark = words.sparkSession
    counts = words.groupBy(F.length("word").alias("length")).count().collect()
    sizes = {r["length"]: filter_sizes(r["count"]) for r in counts}
    shards = sorted((length, shard) for length, (n, _) in sizes.items() for shard in range(n))
    stored = f"{run_dir(spark, 'filters')}/blocks"
    build_filters(words, sizes).write.parquet(stored)
    pairs = spark.createDataFrame([], "word string, n long, near string")
    for start in range(0, len(shards), PASS_SHARDS):
        part = shards[start:start + PASS_SHARDS]
        rows = spark.read.parquet(stored).where(F.struct("length", "shard").isin(
            [F.struct(F.lit(length), F.lit(shard)) for length, shard in part])).collect()
        pairs = pairs.unionAll(hits(words, spark.sparkContext.broadcast(
            {(r["length"], r["shard"]): np.frombuffer(r["blocks"], np.uint64) for r in rows}), sizes))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = pairs.join(known, "near").select("word", "n", "near", "near_n")
    return found.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def hits(words: DataFrame, filters, sizes: dict) -> DataFrame:
    """``word, n, near``: the edits of every word that pass the broadcast ``filters``."""
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, rows in by_length(batches):
            for row, edits in probe(as_letters(rows["word"].tolist()), filters.value, sizes):
                text, width = edits.tobytes().decode("latin-1"), edits.shape[1]
                near = [text[i:i + width] for i in range(0, len(text), width)]
                yield pd.DataFrame({"word": pd.Series(rows["word"].to_numpy(object)[row], dtype=object),
                                    "n": rows["n"].to_numpy()[row], "near": pd.Series(near, dtype=object)})

    return words.mapInPandas(look_up, "word string, n long, near string")


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``forms (word, form)``: the last word that following the forms leads to."""
    jumps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        # Every word takes the root of its root, so the way doubles each time.
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(jumps.join(further, "root", "left").select("word", "root", "next"))
        if moved.where("next is not null").isEmpty():
            return jumps
        jumps = moved.select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """The words of ``docs (text)`` with their usual spelling.

    Words are runs of letters, A-Z in lower case, with at least 6 letters and 5 occurrences ``n``.  ``form`` is the
    most frequent near word (of several, the first in code-point order) if it is at least 5 times as frequent as the
    word itself, else null, and ``form_n`` its count; ``root`` is where following the forms ends, the word itself
    without a form; ``n_near`` counts near words.  Null and empty texts have no words; repeated rows count each time;
    other columns are ignored.
    """
    words = checkpointed(count_words(docs))
    best = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")))
    usual = -F.col("best.col1") >= DOMINANCE * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.col1")).alias("form_n")))
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
