"""Cutting a corpus into shards of nearly equal bytes, with equal texts kept together.

Equal texts form a group.  Groups are ordered by the hash of their text and fall into a fixed
number of hash bins, which are the atoms of a minimax contiguous partition: the smallest shard
capacity that a greedy left-to-right packing can meet is found by binary search, and the
packing at that capacity gives the cuts.  Only the bins' total sizes reach the driver.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, utf8_bytes

BINS = 1 << 16   # atoms of the partition, and the number of bin totals sent to the driver
CELLS = 1 << 11  # per shard, for numbering its rows in parallel


def minimax_cuts(sizes, n_shards: int) -> list[int]:
    """Starts of shards 1.. in ``sizes`` for the contiguous partition into at most ``n_shards``
    parts whose largest sum is smallest.  Parts that stay empty start at the end."""
    ends = np.array([0, *accumulate(int(s) for s in sizes)], dtype=np.int64)

    def pack(capacity: int) -> list[int]:
        cuts = [0]
        for _ in range(n_shards):
            cuts.append(int(np.searchsorted(ends, ends[cuts[-1]] + capacity, side="right")) - 1)
        return cuts

    total = int(ends[-1])
    low, high = max([0, -(-total // n_shards), *(int(s) for s in sizes)]), total
    while low < high:
        middle = (low + high) // 2
        if pack(middle)[-1] == len(ends) - 1:
            high = middle
        else:
            low = middle + 1
    return pack(low)[1:-1]


def shard_contiguous(docs: DataFrame, size: Column, group: Column, n_shards: int) -> DataFrame:
    """Add ``size, shard, slot`` to ``docs``: rows of one ``group`` value share a shard, the
    shards' sums of ``size`` are as even as contiguous cuts allow, and ``slot`` numbers each
    shard's rows from 0 without gaps.

    A null group is a group of its own, null sizes count 0, repeated rows each get a slot, and
    columns of these names are replaced.  A group larger than an even share fills its shard.
    """
    kept = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    rows = docs.select(*kept, F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.pmod(F.xxhash64(group), F.lit(BINS)).cast("int").alias("__bin"))
    totals = np.zeros(BINS, dtype=np.int64)
    for row in rows.groupBy("__bin").agg(F.sum("size").alias("size")).collect():
        totals[row["__bin"]] = row["size"]
    shard = sum((F.when(F.col("__bin") >= cut, 1).otherwise(0) for cut in minimax_cuts(totals, n_shards)), F.lit(0))

    # Rows are numbered inside small cells, which start where the cells before them end.
    rows = (rows.withColumn("shard", shard.cast("int"))
            .withColumn("__cell", F.pmod(F.xxhash64(*[c for c in kept if c != "text"]), F.lit(CELLS)).cast("int")))
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (rows.groupBy("shard", "__cell").agg(F.count("*").alias("__n"))
             .select("shard", "__cell", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first")))
    order = Window.partitionBy("shard", "__cell").orderBy(*[F.col(c) for c in kept if c != "text"])
    numbered = rows.withColumn("__place", F.row_number().over(order) - 1).join(F.broadcast(cells), ["shard", "__cell"])
    return numbered.select(*kept, "size", "shard", (F.col("__first") + F.col("__place")).cast("long").alias("slot"))


def byte_shards(spark: SparkSession, root: str, n_shards: int = 8) -> DataFrame:
    """Every document's shard out of ``n_shards`` of nearly equal bytes, and its slot there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return (shard_contiguous(docs, utf8_bytes(F.col("text")) + 1, text, n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
