"""Finding 64-bit tokens that several documents hold.

Tokens travel packed in arrays, one row per task and bucket, which takes a fraction of the time and space of
single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TOKENS_AT_ONCE = 1_000_000  # tokens that a task packs into one set of rows
BUCKETS_PER_TASK = 2        # the more, the less a task holds at once


def bucket_count(spark: SparkSession) -> int:
    return BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for arrays of this kind several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]][:len(values)]]


def packed(buckets: np.ndarray, n_buckets: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with the columns' values there as bytes."""
    order = np.argsort(buckets, kind="stable")
    ends = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    filled = np.flatnonzero(np.diff(ends))
    out = {"bucket": filled.astype(np.int32)}
    for name, values in columns.items():
        values = values[order]
        out[name] = [values[ends[b]:ends[b + 1]].tobytes() for b in filled]
    return pd.DataFrame(out)


def unpacked(blobs: pd.Series, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), dtype)


def shared_tokens(docs: DataFrame, n_buckets: int, keyed_tokens: Callable[[Iterable], Iterator[tuple[int, np.ndarray]]],
                  percent: int = 0) -> DataFrame:
    """``set_key, n_tokens, tokens, counts``: of each distinct set in ``docs (text)``, the tokens that other sets
    hold as well, and how many sets hold them.  Sets with less than ``percent`` of such tokens are left out.

    ``keyed_tokens`` gives a set's key and its distinct 64-bit tokens for each text."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0

        def flush():
            keys = np.fromiter(held, np.int64, len(held))
            lengths = np.array([len(s) for s in held.values()])
            tokens = np.concatenate(list(held.values()))
            at = np.repeat(np.arange(len(held)), lengths)
            rows = packed((tokens % np.uint64(n_buckets)).astype(np.int32), n_buckets, tokens=tokens, at=at.astype(np.uint32))
            for i, blob in enumerate(rows["at"]):  # each row names only the sets that it needs
                own, places = np.unique(np.frombuffer(blob, np.uint32), return_inverse=True)
                rows.at[i, "at"] = places.astype(np.uint32).tobytes()
                rows.at[i, "keys"], rows.at[i, "sizes"] = keys[own].tobytes(), lengths[own].astype(np.uint32).tobytes()
            return rows[["bucket", "tokens", "at", "keys", "sizes"]]

        for batch in batches:
            for key, tokens in keyed_tokens(batch["text"]):
                if len(tokens) and key not in held:
                    held[key] = tokens
                    size += len(tokens)
                if size > TOKENS_AT_ONCE:
                    yield flush()
                    held, size = {}, 0
        if held:
            yield flush()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys, sizes = [], []
        for at, own, lengths in zip(rows["at"], rows["keys"], rows["sizes"], strict=True):
            places = np.frombuffer(at, np.uint32)
            keys.append(np.frombuffer(own, np.int64)[places])
            sizes.append(np.frombuffer(lengths, np.uint32)[places])
        tokens, keys, sizes = unpacked(rows["tokens"], np.uint64), np.concatenate(keys), np.concatenate(sizes)
        order = np.argsort(tokens)
        same = np.diff(tokens[order]) == 0
        order = order[np.r_[same, False] | np.r_[False, same]]  # most tokens stand in one set only
        order = order[np.lexsort((keys[order], tokens[order]))]
        tokens, keys, sizes = tokens[order], keys[order], sizes[order]
        fresh = np.r_[True, (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])][:len(tokens)]
        tokens, keys, sizes = tokens[fresh], keys[fresh], sizes[fresh]
        _, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        counts = counts[which] if len(tokens) else np.empty(0, np.int64)
        many = counts > 1
        by_set = max(1, n_buckets // BUCKETS_PER_TASK)  # what is shared is little, so each task takes one bucket
        return packed((keys[many] % by_set).astype(np.int32), by_set, tokens=tokens[many],
                      counts=counts[many].astype(np.uint32), keys=keys[many], sizes=sizes[many])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        keys, tokens = unpacked(rows["keys"], np.int64), unpacked(rows["tokens"], np.uint64)
        counts, sizes = unpacked(rows["counts"], np.uint32), unpacked(rows["sizes"], np.uint32)
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        out = []
        for own in np.split(order, starts[1:]):
            n = int(sizes[own[0]])
            if 100 * len(own) >= percent * n:
                out.append((int(keys[own[0]]), n, tokens[own].tobytes(), counts[own].tobytes()))
        return pd.DataFrame(out, columns=["set_key", "n_tokens", "tokens", "counts"])

    sent = docs.select("text").mapInPandas(send, "bucket int, tokens binary, at binary, keys binary, sizes binary")
    counted = sent.groupBy("bucket").applyInPandas(count, "bucket int, tokens binary, counts binary, keys binary, sizes binary")
    return counted.groupBy("bucket").applyInPandas(
        gather, "set_key long, n_tokens long, tokens binary, counts binary")
