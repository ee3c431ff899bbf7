"""Near-duplicate documents by an exact Jaccard join over word shingles.

A document is the set of its distinct five-word shingles, hashed to 64 bits; equal sets are one class.
Two sets of similarity t share more than a prefix of either can miss: whatever global order the shingles
are in, the first ``n - ceil(t * n) + 1`` of both have one in common.  Candidates must meet in the prefixes of several
orders.  All orders put rare shingles first and break ties by different hashes.

1. Shingles are sent to buckets, which find those that two or more sets share, and their counts.  A set
   with too few of them has no partner and drops out.
2. Sets that meet in a prefix of the first order form blocks, by connected components.
3. Inside a block, pairs that meet in the prefixes of every order are verified.  A set that has been
   linked is not compared again, so a block yields a spanning forest of links, never all its pairs.
4. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checkpointed, read_table, small_batches
from .components import connected_components
from .packing import bucket_count, distinct, shared_tokens

WORDS = 5
PERCENT = 75
ORDER_SEEDS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Multipliers of the words in a shingle, and a random value for each byte; white space counts nothing.
FACTORS = np.random.default_rng(5).integers(1 << 62, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_VALUES = np.where(WHITE, np.uint64(0), np.random.default_rng(6).integers(1, 1 << 63, 256, np.uint64))
BYTES_AT_ONCE = 500_000     # text that is hashed together
BLOCK_ROWS = 4096           # larger blocks are compared part by part


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Another pseudo-random order of 64-bit values for each seed."""
    x = values ^ np.uint64(seed)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of lower-case ``data``; ASCII white space parts words."""
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.r_[True, white[:-1]])
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    inside = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int(inside.max()), ORDER_SEEDS[0], np.uint64)])
    return starts, mix(np.add.reduceat(BYTE_VALUES[data[starts[0]:]] * powers[inside], starts - starts[0]), 1)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of five words; of all words together if there are fewer."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode().lower())  # bytes.lower() changes ASCII letters only
        size += len(held[-1])
        if size > BYTES_AT_ONCE:
            yield from _shingle_chunk(held)
            held, size = [], 0
    if held:
        yield from _shingle_chunk(held)


def _shingle_chunk(texts: list[bytes]) -> Iterator[np.ndarray]:
    starts, words = word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    n = max(0, len(words) - WORDS + 1)
    runs = mix(sum((words[k:n + k] * np.uint64(f) for k, f in enumerate(FACTORS)), np.zeros(n, np.uint64)), WORDS)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= WORDS:
            yield distinct(runs[a:b - WORDS + 1])
        elif a == b:
            yield np.empty(0, np.uint64)
        else:
            yield mix((words[a:b] * FACTORS[:b - a]).sum(keepdims=True), b - a)


def set_key(shingles: np.ndarray) -> int:
    """Identity of a set as a signed 64-bit number."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)))


def keyed_sets(texts: Iterable[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    return ((set_key(shingles), shingles) for shingles in shingle_sets(texts))


def with_sets(docs: DataFrame) -> DataFrame:
    """Add ``n_shingles`` and ``set_key`` (null for a text without words)."""
    @F.pandas_udf("n_shingles long, set_key long")
    def sets(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [(len(s), set_key(s) if len(s) else None) for s in shingle_sets(batch)]
            yield pd.DataFrame({"n_shingles": [n for n, _ in found], "set_key": pd.array([k for _, k in found], dtype="Int64")})

    return docs.withColumn("__set", sets("text")).select(*docs.columns, "__set.*")


def prefix(tokens: np.ndarray, counts: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The set's prefix in one order, without the shingles that no other set holds; those come first."""
    length = n - -(-PERCENT * n // 100) + 1 - (n - len(tokens))
    return tokens[np.lexsort((mix(tokens, seed), counts))[:max(0, length)]]


def link_sets(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], prefixes: list[list[np.ndarray]]) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``; ``prefixes`` has a list for each order."""
    ends = np.cumsum([0, *map(len, sets)])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    meetings = []
    for order in prefixes:
        lengths = np.array([len(p) for p in order])
        flat = np.concatenate(order)
        owner = np.repeat(np.arange(len(sets)), lengths)
        by_token = np.argsort(flat, kind="stable")
        flat_sorted, owners = flat[by_token], owner[by_token]
        first, last = np.searchsorted(flat_sorted, flat), np.searchsorted(flat_sorted, flat, side="right")
        meetings.append((np.r_[0, np.cumsum(lengths)], first, last, owners))
    waiting = np.ones(len(sets), bool)
    mark = np.zeros(int(tokens.max()) + 1, bool)
    links = []
    for start in range(len(sets)):
        todo = [start] if waiting[start] else []
        waiting[start] = False
        while todo:
            i = todo.pop()
            found = None
            for at, first, last, owners in meetings:
                lists = [owners[a:b] for a, b in zip(first[at[i]:at[i + 1]], last[at[i]:at[i + 1]], strict=True) if b - a > 1]
                met = np.unique(np.concatenate(lists)) if lists else np.empty(0, np.int64)
                met = met[waiting[met]]
                found = met if found is None else found[np.isin(found, met, assume_unique=True)]
                if not len(found):
                    break
            found = found[(100 * sizes[found] >= PERCENT * sizes[i]) & (100 * sizes[i] >= PERCENT * sizes[found])]
            if not len(found):
                continue
            own = tokens[ends[i]:ends[i + 1]]
            mark[own] = True
            lengths = ends[found + 1] - ends[found]
            offsets = np.r_[0, np.cumsum(lengths)[:-1]]
            flat = np.repeat(ends[found] - offsets, lengths) + np.arange(int(lengths.sum()))
            common = np.add.reduceat(mark[tokens[flat]].astype(np.int64), offsets)
            mark[own] = False
            for j in found[100 * common >= PERCENT * (sizes[i] + sizes[found] - common)].tolist():
                links.append((int(keys[i]), int(keys[j])))
                waiting[j] = False
                todo.append(j)
    return links


def _link_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside the blocks of a partition, whose rows come block by block.  Blocks share no prefix, so
    several small ones are worked off together."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_key")
        sets = [np.frombuffer(b, np.uint64) for b in rows["tokens"]]
        counts = [np.frombuffer(b, np.uint32) for b in rows["counts"]]
        sizes = rows["n_shingles"].to_numpy()
        prefixes = [[prefix(s, c, int(n), seed) for s, c, n in zip(sets, counts, sizes, strict=True)] for seed in ORDER_SEEDS]
        return pd.DataFrame(link_sets(rows["set_key"].to_numpy(), sizes, sets, prefixes), columns=["u", "v"], dtype="int64")

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK_ROWS:
            rows = pd.concat(held)
            last = (rows[["block", "part"]] == rows[["block", "part"]].iloc[-1]).all(axis=1)
            if not last.all():
                yield links(rows[~last])
            held = [rows[last]]
    if held and len(rows := pd.concat(held)):
        yield links(rows)


def similar_sets(docs: DataFrame) -> DataFrame:
    """``node, root``: components of the sets of ``docs (text)`` that are linked, keyed by ``set_key``."""
    small_batches(docs.sparkSession)
    n_buckets = bucket_count(docs.sparkSession)
    shared = checkpointed(shared_tokens(docs, n_buckets, keyed_sets, PERCENT)
                          .withColumnRenamed("n_tokens", "n_shingles"))

    @F.pandas_udf("array<long>")
    def first_prefix(tokens: pd.Series, counts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([prefix(np.frombuffer(t, np.uint64), np.frombuffer(c, np.uint32), int(n), ORDER_SEEDS[0]).view(np.int64)
                          for t, c, n in zip(tokens, counts, sizes, strict=True)])

    places = shared.select("set_key", F.explode(first_prefix("tokens", "counts", "n_shingles")).alias("token"))
    hubs = places.groupBy("token").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("other")).where("hub != other")
    meeting = places.join(hubs, "token").select(F.col("set_key").alias("u"), F.col("hub").alias("v")).distinct()
    blocks = connected_components(meeting)
    blocks = blocks.unionAll(blocks.select("root", "root").distinct()).toDF("set_key", "block")

    # A block too large for one task is cut into parts, and every pair of parts meets in one task.
    parts = blocks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_parts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("n_parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    rows = (shared.join(blocks.join(parts, "block"), "set_key").withColumn("own", own).withColumn("other", other)
            .withColumn("part", F.least("own", "other") * F.col("n_parts") + F.greatest("own", "other")))
    links = (rows.select("block", "part", "set_key", "n_shingles", "tokens", "counts")
             .repartition("block", "part").sortWithinPartitions("block", "part")
             .mapInPandas(_link_blocks, "u long, v long"))
    return connected_components(links)


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest id that links of similarity 0.75 or more reach.  ``kept`` marks one document of each
    group, the one with that id.  Texts without words link with nothing, so each has its own id and is kept.
    Null ids rank last; repeated rows are copies of one document.
    """
    small_batches(docs.sparkSession)
    rows = checkpointed(with_sets(docs.select("doc_id", "text")).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "n_shingles", "set_key"))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    firsts = rows.where("set_key is not null").groupBy("set_key").agg(F.min(rank).alias("first"))
    roots = firsts.join(similar_sets(docs), F.col("set_key") == F.col("node"), "left").select(
        "set_key", "first", F.coalesce("root", "set_key").alias("root"))
    groups = roots.groupBy("root").agg(F.min("first").alias("group_first"))
    classes = roots.join(groups, "root").select("set_key", "group_first")
    joined = rows.join(classes, "set_key", "left").withColumn("group_first", F.coalesce("group_first", rank))
    return joined.select("doc_id", "text_hash", "n_shingles", F.col("group_first.doc_id").alias("component_id"),
                         (F.col("group_first") == rank).alias("kept"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    key = [F.coalesce("doc_id", F.lit(-1 << 63)).alias("__id"), F.xxhash64("text").alias("__text")]
    kept = similar_groups(docs).where("kept").select(
        key[0], F.col("text_hash").alias("__text")).distinct()
    return docs.select("*", *key).join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies that it is in."""
    return (similar_groups(read_table(spark, root, "documents"))
            .select("doc_id", "n_shingles", "component_id"))
