"""Removal of long byte strings that earlier documents hold.

Strings of 50 bytes are dealt out by the smallest hash of the 16-byte strings inside them, so equal ones meet,
and neighbours mostly travel together as one segment.  Only segments whose hash stands in several texts
are sent.  Each task sorts the suffixes of its distinct segments and forms their Burrows-Wheeler transform.
Breadth-first backward extension from the empty string then finds the borders between suffixes in the order of
the length that they have in common, and stops at 50: suffixes without a border between them share 50 bytes.

Segments of a passage that very many texts hold would all meet in one task.  Their strings are dealt out one by
one instead: an aggregate finds the first text of each, and a join takes it back to the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checkpointed, read_table, small_batches
from .packing import BUCKETS_PER_TASK, bucket_count, distinct, packed, shared_tokens, unpacked
from .similarity import mix

LENGTH = 50
GRAM = 16
SUFFIXES_AT_ONCE = 100_000  # their arrays stay in the processor's cache
FREQUENT = 10_000  # texts whose segments with equal hashes may meet in one task
POSITIONS_AT_ONCE = 200_000  # strings that a task collects before it deals them out
LAST = (1 << 63) - 1  # stands for a null id
RUNS = "bucket int, keys binary, start binary, stop binary"


def anchors(data: bytes) -> np.ndarray:
    """For each 50-byte string of ``data``, the smallest hash of the 16-byte strings in it."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)
    least = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:], 1)
    width, size = LENGTH - GRAM + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    return np.minimum(least[:len(least) - (width - size)], least[width - size:])


def text_key(data: bytes) -> int:
    """The hash that Spark's ``xxhash64`` gives the same text."""
    return int(np.uint64(xxhash.xxh64_intdigest(data, 42)).astype(np.int64))


def keyed_anchors(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    for data in ((text or "").encode() for text in texts):
        yield text_key(data), distinct(anchors(data))


def suffix_groups(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Number of each position of ``data`` (bytes); positions have equal numbers if and only if the
    ``length`` bytes from there on are equal.  At most 55; past the end, a symbol smaller than any byte follows."""
    n = len(data) + 1
    text = np.r_[data.astype(np.uint64) + np.uint64(1), np.uint64(0)]
    # Suffix order by doubling: by 7 symbols, then 14, 28 and 56.  Only tied suffixes are sorted again.
    padded = np.r_[text, np.zeros(6, np.uint64)]
    key = sum((padded[k:k + n] << np.uint64(9 * (6 - k)) for k in range(7)), np.zeros(n, np.uint64))
    order, tied, rank = np.arange(n), np.arange(n), np.zeros(n + 28, np.int64)
    for size in (7, 14, 28, 56):
        by_key = np.argsort(key)
        at, key = order[tied][by_key], key[by_key]
        order[tied] = at
        starts = np.r_[True, key[1:] != key[:-1], True]
        rank[at] = np.maximum.accumulate(np.where(starts[:-1], tied, 0)) + 1
        tied = tied[~(starts[:-1] & starts[1:])]
        if size == 56 or not len(tied):
            break
        at = order[tied]
        key = rank[at] << 32 | rank[at + size]
    heads = text[order].astype(np.int16)
    last = text[order - 1].astype(np.int16)  # the Burrows-Wheeler transform
    back = np.empty(n, np.int64)
    back[np.argsort(last, kind="stable")] = np.arange(n)

    border = np.zeros(n + 1, bool)
    border[0] = True
    source = np.zeros(n, np.int32)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        one = high - low == 1
        single = back[low[one]]
        low, high = low[~one], high[~one]
        widths = high - low
        # Suffixes of one interval stay together where the same symbol precedes them.
        moved = back[np.arange(widths.sum()) + np.repeat(low - np.cumsum(widths) + widths, widths)]
        source[moved] = np.repeat(np.arange(1, len(low) + 1), widths)
        at = np.flatnonzero(source)
        starts = np.r_[True, (source[at[1:]] != source[at[:-1]]) | (heads[at[1:]] != heads[at[:-1]]), True]
        source[moved] = 0
        low, high = np.r_[single, at[starts[:len(at)]]], np.r_[single, at[starts[1:len(at) + 1]]] + 1
        new = ~border[high]
        low, high = low[new], high[new]
        border[high] = True
        if not len(low):
            break
    groups = np.empty(n, np.int64)
    groups[order] = np.cumsum(border[:n])
    return groups[:-1]


def earlier_strings(segments: list[bytes], firsts: np.ndarray) -> np.ndarray:
    """For each 50-byte string in the segments, one after another, the smallest of ``firsts`` among those that hold it."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    lengths = np.array([len(s) for s in segments])
    starts = np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]
    groups = suffix_groups(data)[at]
    least = np.full(int(groups.max()) + 1, LAST)
    np.minimum.at(least, groups, firsts[owner])
    return least[groups]


def among(values: np.ndarray, tokens: bytes) -> np.ndarray:
    """Positions of ``values`` that are among the packed ``tokens``; faster than ``np.isin`` for short arrays."""
    known = np.sort(np.frombuffer(tokens, np.uint64))
    if not len(known):
        return np.empty(0, np.int64)
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values)


def _send_segments(n_buckets: int):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            segments, found = [], []
            for first, text, tokens in zip(batch["first"], batch["text"], batch["rare"], strict=True):
                data = text.encode()
                least = anchors(data)
                edges = np.flatnonzero(np.r_[True, least[1:] != least[:-1], True])
                values = least[edges[:-1]]
                at = among(values, tokens)
                start, stop = edges[at], edges[at + 1] + LENGTH - 1
                segments += [data[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
                found.append((values[at], np.full(len(at), text_key(data)), np.full(len(at), first), start, stop - start))
            if not segments:
                continue
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            bucket = (columns[0] % np.uint64(n_buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            rows = [(int(bucket[own[0]]), *(pack.compress(c[own].tobytes()) for c in columns), pack.compress(b"".join([segments[i] for i in own])))
                    for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)]
            yield pd.DataFrame(rows, columns=["bucket", "anchor", "keys", "firsts", "starts", "sizes", "data"])
    return send


def _find_runs(n_buckets: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor()

        def column(name: str) -> bytes:
            return b"".join(unpack.decompress(part) for part in rows[name])

        anchor = np.frombuffer(column("anchor"), np.uint64)
        keys, firsts, starts, sizes = (np.frombuffer(column(c), np.int64) for c in ("keys", "firsts", "starts", "sizes"))
        data = column("data")
        ends = np.cumsum(sizes)
        out: list[tuple[np.ndarray, ...]] = []

        def settle(held: list[int]) -> None:
            distinct: dict[bytes, int] = {}
            which = np.array([distinct.setdefault(data[ends[i] - sizes[i]:ends[i]], len(distinct)) for i in held])
            mine, segments = np.array(held), list(distinct)
            least = np.full(len(segments), LAST)
            np.minimum.at(least, which, firsts[mine])
            n_strings = np.array([len(s) for s in segments]) - LENGTH + 1
            # Equal strings have equal hashes.  Where only one segment has a hash, all texts hold all of its strings.
            earliest = np.repeat(least, n_strings)
            hashes = np.empty(len(segments), np.uint64)
            hashes[which] = anchor[mine]
            _, same, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            several = counts[same] > 1
            if several.any():
                earliest[np.repeat(several, n_strings)] = earlier_strings(
                    [segments[i] for i in np.flatnonzero(several)], least[several])
            # The strings of all held segments, with a gap behind each segment.
            lengths = n_strings[which] + 1
            segment = np.repeat(np.arange(len(held)), lengths)
            at = np.arange(len(segment)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            string = np.repeat((np.cumsum(n_strings) - n_strings)[which], lengths) + at
            gap = at == lengths[segment] - 1
            string[gap] = 0
            taken = (earliest[string] < firsts[mine][segment]) & ~gap
            begin, end = np.flatnonzero(taken != np.r_[False, taken[:-1]]).reshape(-1, 2).T
            own = mine[segment[begin]]
            out.append((keys[own], starts[own] + at[begin], starts[own] + at[end] + LENGTH - 1))

        held, size = [], 0
        by_anchor = np.argsort(anchor, kind="stable")
        for i, following in zip(by_anchor.tolist(), [*by_anchor[1:].tolist(), -1], strict=True):
            held.append(i)
            size += int(sizes[i])
            if following < 0 or size > SUFFIXES_AT_ONCE and anchor[following] != anchor[i]:
                settle(held)
                held, size = [], 0
        key, start, stop = (np.concatenate(x) for x in zip(*out, strict=True)) if out else [np.empty(0, np.int64)] * 3
        by_text = max(1, n_buckets // BUCKETS_PER_TASK)
        return packed((key % by_text).astype(np.int32), by_text, keys=key, start=start, stop=stop)
    return find


def _deal_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per distinct string of frequent hashes, with the places ``(text key, first, start)`` that hold it."""
    def rows() -> pd.DataFrame:
        return pd.DataFrame([(string, min(places[1::3]), max(places[1::3]), np.array(places, np.int64).tobytes())
                             for string, places in held.items()], columns=["string", "first", "last", "places"])

    held: dict[bytes, list[int]] = {}
    size = 0
    for batch in batches:
        for first, text, tokens in zip(batch["first"], batch["text"], batch["often"], strict=True):
            data = text.encode()
            key = text_key(data)
            for start in among(anchors(data), tokens).tolist():
                held.setdefault(data[start:start + LENGTH], []).extend((key, first, start))
                size += 1
            if size > POSITIONS_AT_ONCE:
                yield rows()
                held, size = {}, 0
    if held:
        yield rows()


def _later_places(by_text: int):
    def later(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places = [np.frombuffer(p, np.int64).reshape(-1, 3) for p in batch["places"]]
                keys, _, start = np.concatenate([p[p[:, 1] > least] for p, least in zip(places, batch["least"], strict=True)]).T
                yield packed((keys % by_text).astype(np.int32), by_text, keys=keys, start=start, stop=start + LENGTH)
    return later


def _merge_runs(rows: pd.DataFrame) -> pd.DataFrame:
    keys, start, stop = (unpacked(rows[c], np.int64) for c in ("keys", "start", "stop"))
    order = np.lexsort((start, keys))
    out: dict[int, list[list[int]]] = {}
    for key, a, b in zip(keys[order].tolist(), start[order].tolist(), stop[order].tolist(), strict=True):
        spans = out.setdefault(key, [])
        if spans and a <= spans[-1][1]:
            spans[-1][1] = max(b, spans[-1][1])
        else:
            spans.append([a, b])
    return pd.DataFrame(out.items(), columns=["text_key", "spans"])


def remove_shared_substrings(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Cut every byte of ``docs (doc_id, text, ...)`` that lies in a 50-byte string which also starts in a document
    with a smaller id.  All strings are judged on the input.

    Adds ``left``, the remaining UTF-8 bytes, and ``removed``, the cut ``(start, end)`` in bytes of the original;
    such columns are replaced.  Null texts count as empty.  Null ids rank last; rows with equal ids are not cut for
    each other.  Strings whose hash more than ``frequent`` texts hold are compared one by one.
    """
    small_batches(docs.sparkSession)
    n_buckets = bucket_count(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("left", "removed")]
    # Plain columns under new names: the search and the cut then read the same shuffle of the texts.
    rows = docs.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(kept)],
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    text, rank = F.col(f"_{kept.index('text')}"), F.coalesce(f"_{kept.index('doc_id')}", F.lit(LAST))
    # Of equal texts only the one with the smallest id needs a search; it holds all that the others have.
    firsts = checkpointed(rows.groupBy("text_key").agg(F.min(rank).alias("first")))
    @F.pandas_udf("rare binary, often binary")
    def by_frequency(tokens: pd.Series, counts: pd.Series) -> pd.DataFrame:
        split = ((np.frombuffer(t, np.uint64), np.frombuffer(c, np.uint32) > frequent) for t, c in zip(tokens, counts, strict=True))
        return pd.DataFrame([(t[~often].tobytes(), t[often].tobytes()) for t, often in split], columns=["rare", "often"])

    shared = (shared_tokens(docs, n_buckets, keyed_anchors)
              .select(F.col("set_key").alias("text_key"), by_frequency("tokens", "counts").alias("t")).select("text_key", "t.*"))
    placed = rows.join(firsts, "text_key")
    searched = placed.where(rank <= F.col("first")).join(shared, "text_key").select("first", text.alias("text"), "rare", "often")
    alone = (searched.mapInPandas(_send_segments(n_buckets), "bucket int, anchor binary, keys binary, firsts binary, "
                                  "starts binary, sizes binary, data binary")
             .groupBy("bucket").applyInPandas(_find_runs(n_buckets), RUNS))
    dealt = searched.where(F.octet_length("often") > 0).mapInPandas(
        _deal_strings, "string binary, first long, last long, places binary")
    earliest = (dealt.groupBy("string").agg(F.min("first").alias("least"), F.max("last").alias("latest"))
                .where("least < latest").select("string", "least"))
    again = (dealt.select("string", "places").join(earliest, "string")
             .mapInPandas(_later_places(max(1, n_buckets // BUCKETS_PER_TASK)), RUNS))
    runs = alone.unionAll(again).groupBy("bucket").applyInPandas(_merge_runs, "text_key long, spans array<array<long>>")

    @F.pandas_udf("left binary, removed array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, copy, found in zip(texts, copies, spans, strict=True):
            data = (text or "").encode()
            cuts = [(0, len(data))] if copy and len(data) >= LENGTH else [] if copy or found is None else [tuple(s) for s in found]
            edges = [0, *(int(x) for span in cuts for x in span), len(data)]
            left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append((left, [{"start": int(a), "end": int(b)} for a, b in cuts]))
        return pd.DataFrame(out, columns=["left", "removed"])

    return placed.join(runs, "text_key", "left").select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], cut(text, rank > F.col("first"), "spans").alias("_c")
    ).select(*kept, "_c.*")


def documents_without_shared_substrings(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without the 50-byte strings of earlier ones, and a digest of it."""
    cut = remove_shared_substrings(read_table(spark, root, "documents").select("doc_id", "text"))
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return cut.select("doc_id", (F.octet_length("left") + n_removed).cast("long").alias("n_bytes"), n_removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256"))
