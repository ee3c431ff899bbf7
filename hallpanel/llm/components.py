"""Connected components of a large graph."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpointed

EDGE = "u long, v long"
AT_ONCE = 500_000  # edges that one contraction looks at


def spanning_stars(pairs) -> dict[int, int]:
    """Node -> smallest node of its component, for the nodes that are not the smallest themselves."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the edges of a partition by stars that connect the same nodes."""
    held: dict[int, int] = {}
    for batch in batches:
        held = spanning_stars([*held.items(), *zip(batch["u"].tolist(), batch["v"].tolist(), strict=True)])
        if len(held) > AT_ONCE:
            yield pd.DataFrame(held.items(), columns=["u", "v"])
            held = {}
    yield pd.DataFrame(held.items(), columns=["u", "v"], dtype="int64")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` from ``edges (u, v)`` of longs: every node that is not the smallest of its component,
    with the smallest.

    Large-star and small-star steps take turns until nothing changes.  They aggregate and join on
    single nodes, so a component of any size spreads over all tasks.
    """
    edges = checkpointed(edges.where("u != v").mapInPandas(_contract, EDGE).distinct())
    seen = None
    while True:
        # Large star: every node points its larger neighbours to the smallest node around it.
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: every node points itself and its smaller neighbours to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = checkpointed(small.select("e.*").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now
