"""Removal of repeated lines, paragraphs and longer passages across a corpus.

Every unit is normalised and hashed; over the whole corpus the occurrence in the smallest
``(doc_id, position)`` stays.  All others are repeats.  Short ones, such as a heading or a greeting, belong
to many texts of their own right, so only runs of neighbouring repeats with enough words are cut, with their offsets
in the original text.

A passage that is quoted inside other text need not fill whole lines.  Runs of a fixed number of words are therefore
units as well, wherever they begin.  Most of them stand in one text only, so each is first represented by the smallest
hash of the shorter runs inside it, and only those whose representative stands in several texts, or that repeat within
their own, are compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, checkpointed, read_table, small_batches
from .packing import BUCKETS_PER_TASK, bucket_count, distinct, packed, shared_tokens, unpacked
from .similarity import ORDER_SEEDS, mix, word_hashes
from .substrings import among

SEPARATORS = {"line": "\n", "paragraph": "\n\n"}
MIN_WORDS = 20
PASSAGE_WORDS = 40  # shorter quotations belong to the text around them
LAST = (1 << 63) - 1  # stands for a null id


def text_key(text: str) -> int:
    """The first 64 bits of the text's MD5 digest, in the same order, as a signed number."""
    return int(hashlib.md5(text.encode()).hexdigest()[:16], 16) - (1 << 63)


def word_runs(text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``n`` words of ``text``, its hash and the smallest hash of the runs half as long inside it."""
    _, words = word_hashes(np.frombuffer(text.lower().encode(), np.uint8))
    count, half = len(words) - n + 1, (n + 1) // 2
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    factor, short = np.uint64(ORDER_SEEDS[0]), np.zeros(len(words) - half + 1, np.uint64)
    for k in range(half):
        short = short * factor + words[k:k + len(short)]
    short = mix(short, half)
    least = reduce(np.minimum, (short[k:k + count] for k in range(n - half + 1)))
    return mix(short[:count] * factor + short[n - half:], n), least


def _keyed_runs(n: int):
    def keyed(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        return ((text_key(text), distinct(word_runs(text, n)[1])) for text in texts if text)
    return keyed


def _send_runs(n: int, n_buckets: int):
    """Deal out the runs of ``n`` words that may stand elsewhere, with the first id, key and word number of each."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for first, key, text, tokens in zip(batch["first"], batch["text_key"], batch["text"], batch["tokens"], strict=True):
                runs, least = word_runs(text or "", n)
                if not len(runs):
                    continue
                order = np.argsort(runs)
                same = runs[order[1:]] == runs[order[:-1]]
                starts = np.union1d(order[np.r_[same, False] | np.r_[False, same]], among(least, tokens or b""))
                found.append((least[starts], runs[starts], np.full(len(starts), first), np.full(len(starts), key), starts))
            if found:
                least, runs, firsts, keys, starts = (np.concatenate(c) for c in zip(*found, strict=True))
                yield packed((least % np.uint64(n_buckets)).astype(np.int32), n_buckets, runs=runs, firsts=firsts, keys=keys,
                             starts=starts.astype(np.int32))
    return send


def _later_runs(n_buckets: int):
    """All but the earliest place of each run, dealt out by text."""
    def later(rows: pd.DataFrame) -> pd.DataFrame:
        runs, starts = unpacked(rows["runs"], np.uint64), unpacked(rows["starts"], np.int32)
        firsts, keys = unpacked(rows["firsts"], np.int64), unpacked(rows["keys"], np.int64)
        order = np.lexsort((starts, keys, firsts, runs))
        runs, starts, keys = runs[order], starts[order], keys[order]
        new = np.r_[True, runs[1:] != runs[:-1]][:len(runs)]
        earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
        repeated = (keys != keys[earliest]) | (starts != starts[earliest])  # a row that is there twice is no repeat
        keys, starts = keys[repeated], starts[repeated]
        return packed((keys % n_buckets).astype(np.int32), n_buckets, keys=keys, starts=starts)
    return later


def _runs_of_texts(rows: pd.DataFrame) -> pd.DataFrame:
    keys, starts = unpacked(rows["keys"], np.int64), unpacked(rows["starts"], np.int32)
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    return pd.DataFrame({"text_key": keys[edges[:-1]],
                         "starts": [starts[a:b].tobytes() for a, b in pairwise(edges.tolist())]})


def repeated_runs(texts: DataFrame, shared: DataFrame, n: int) -> DataFrame:
    """``text_key, starts``: where ``texts (first, text_key, text)`` hold runs of ``n`` words that stand earlier."""
    n_buckets = bucket_count(texts.sparkSession)
    by_text = max(1, n_buckets // BUCKETS_PER_TASK)
    searched = texts.join(shared.select(F.col("set_key").alias("text_key"), "tokens"), "text_key", "left")
    return (searched.mapInPandas(_send_runs(n, n_buckets), "bucket int, runs binary, firsts binary, keys binary, starts binary")
            .groupBy("bucket").applyInPandas(_later_runs(by_text), "bucket int, keys binary, starts binary")
            .groupBy("bucket").applyInPandas(_runs_of_texts, "text_key long, starts binary"))


def long_runs(units: list[str], repeats: set[int], min_words: int) -> set[int]:
    """The positions of ``repeats`` that stand in runs of at least ``min_words`` words; units without a word neither
    end a run nor belong to it."""
    kept, run, words = set(), [], 0
    for at, unit in enumerate([*units, "end"]):
        n = len(re.findall(WORD, unit))
        if at in repeats:
            run.append(at)
            words += n
        elif n:
            kept.update(run if words >= min_words else ())
            run, words = [], 0
    return kept


def passage_spans(text: str, starts: Iterable[int], n: int) -> Iterator[tuple[int, int]]:
    """Where ``text`` holds the runs of ``n`` words from the words ``starts`` (ascending) on, each stretch with the
    character behind it, unless that would join two lines."""
    stretches: list[list[int]] = []
    for start in starts:
        if stretches and start <= stretches[-1][1]:
            stretches[-1][1] = start + n
        else:
            stretches.append([start, start + n])
    words = [m.span() for m in re.finditer(WORD, text)] if stretches else []
    for first, end in stretches:
        a, b = words[first][0], words[end - 1][1]
        yield a, b + (text[b:b + 1] != "\n" or text[:a][-1:] in ("", "\n")) * (b < len(text))


def remove_repeats(docs: DataFrame, unit: str = "line", min_words: int = MIN_WORDS,
                   passage_words: int | None = None) -> DataFrame:
    """Cut repeated units from ``docs (doc_id, text, ...)`` where neighbours have ``min_words`` words together.
    With ``passage_words``, also cut every run of so many words that stands earlier, wherever in a unit it begins.

    Units are equal if they are after lower-casing and with white space runs as one space; units
    without a word always stay, unless a passage goes over them.  All repeats are judged on the input.  Replaces
    ``text`` by what is left and adds ``n_removed`` (code points cut, separators included) and ``removed``, the cut
    ``(start, end)`` in code points of the original.  Null texts stay null.  Rows equal in id and text are one
    document and are cut alike; null ids rank last.
    """
    small_batches(docs.sparkSession)
    separator = SEPARATORS[unit]
    kept = [c for c in docs.columns if c not in ("n_removed", "removed")]
    # Plain columns under new names: the search and the cut then read the same shuffle of the texts.
    key = F.conv(F.substring(F.md5(F.coalesce("text", F.lit(""))), 1, 16), 16, -10).cast("long")
    rows = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(kept)],
                       key.bitwiseXOR(F.lit(-1 << 63)).alias("text_key"))
    text, rank = F.col(f"_{kept.index('text')}"), F.coalesce(f"_{kept.index('doc_id')}", F.lit(LAST))
    # Of equal texts only the one with the smallest id needs a search: all units of the others are repeats.
    firsts = checkpointed(rows.groupBy("text_key").agg(F.min(rank).alias("first")))
    placed = rows.join(firsts, "text_key")
    searched = placed.where(rank <= F.col("first")).select("first", "text_key", text.alias("text"))
    units = (searched.select("first", "text_key", F.posexplode(F.split("text", separator)).alias("at", "unit"))
             .where(F.col("unit").rlike(WORD))
             .select("first", "text_key", "at",
                     F.xxhash64(F.lower(F.trim(F.regexp_replace("unit", r"\s+", " ")))).alias("digest")))
    place = F.struct("first", "text_key", "at")
    earliest = units.groupBy("digest").agg(F.min(place).alias("least"), F.count("*").alias("n")).where("n > 1")
    repeats = (units.join(earliest, "digest").where(place != F.col("least"))
               .groupBy("text_key").agg(F.collect_set("at").alias("cuts")))
    found = placed.join(repeats, "text_key", "left")
    if passage_words:
        shared = shared_tokens(docs, bucket_count(docs.sparkSession), _keyed_runs(passage_words))
        found = found.join(repeated_runs(searched, shared, passage_words), "text_key", "left")
    else:
        found = found.withColumn("starts", F.lit(None).cast("binary"))

    @F.pandas_udf("text string, n_removed long, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, copies: pd.Series, cuts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, copy, repeated, starts in zip(texts, copies, cuts, runs, strict=True):
            if text is None or not copy and repeated is None and starts is None:
                rows.append((text, 0, []))
                continue
            parts, edges = text.split(separator), [0]
            for part in parts:
                edges.append(edges[-1] + len(part) + len(separator))
            if copy:
                repeated = {i for i, part in enumerate(parts) if re.search(WORD, part)}
                starts = range(len(re.findall(WORD, text)) - passage_words + 1) if passage_words else ()
            else:
                repeated = set(() if repeated is None else repeated.tolist())
                starts = np.frombuffer(starts or b"", np.int32).tolist()
            repeated = long_runs(parts, repeated, min_words)
            spans: list[tuple[int, int]] = []
            for a, b in sorted([*((edges[i], min(edges[i + 1], len(text))) for i in repeated),
                                *passage_spans(text, starts, passage_words or 0)]):
                if spans and a < spans[-1][1]:
                    a, b = spans[-1][0], max(b, spans.pop()[1])
                spans.append((a, b))
            borders = [0, *(x for span in spans for x in span), len(text)]
            left = "".join(text[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True))
            rows.append((left, len(text) - len(left), [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "n_removed", "removed"])

    out = found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)],
                       cut(text, rank > F.col("first"), "cuts", "starts").alias("__cut"))
    return out.select(*[F.col("__cut.text").alias(c) if c == "text" else F.col(c) for c in kept],
                      "__cut.n_removed", "__cut.removed")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the longer passages that an earlier document or line already holds, be they whole lines
    or parts of them."""
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), passage_words=PASSAGE_WORDS)
