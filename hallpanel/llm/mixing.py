"""Mixing sources to target weights by repeating documents.

Sizes are summed per source and shared out anew by weight.  A source whose target is r times
its size gives every document ``floor(r)`` times, and one copy more with probability equal to
the fraction of r.  These Bernoulli draws are seeded by hashes and spread evenly over documents
ordered by size, so a source's total stays within about one document of its target instead of
wandering as independent draws would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, word_count

ROWS_PER_STRATUM = 2000


def source_targets(sizes: DataFrame, weights=(1.0, 2.0, 3.0), cap: float = 3.0) -> DataFrame:
    """Targets per source from rows of ``(source, size)``.

    Sources are ordered by code point, null last, and take ``weights`` in turn.  They share the
    sum of all sizes by weight; a target stops at ``cap`` times the source's size, and what it
    leaves is shared again by weight until no target is above its cap.  Returns ``source,
    source_size, n_docs, target, rate``; a source of size 0 has target and rate 0.

    The final shares are ``min(cap * size, level * weight)`` for one common level, found from
    running sums over the sources in the order in which they reach their caps.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    choices = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.groupBy("source")
             .agg(F.sum("size").cast("long").alias("source_size"), F.count("*").alias("n_docs"))
             .withColumn("weight", F.get(choices, (F.row_number().over(by_name) - 1) % len(weights)))
             .withColumn("ceiling", cap * F.col("source_size"))
             .withColumn("fill", F.col("ceiling") / F.col("weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(by_cap), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    capped = F.col("level") >= F.col("fill")
    level = F.min(F.when(~capped, F.struct("fill", "level"))).over(everything)["level"]
    target = F.when(capped, F.col("ceiling")).otherwise(F.least("ceiling", level * F.col("weight")))
    return (table.withColumn("target", target)
            .select("source", "source_size", "n_docs", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))


def mix_sources(docs: DataFrame, size: Column, weights=(1.0, 2.0, 3.0), cap: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Add ``size, source_size, target, copies`` to ``docs (doc_id, text, source, ...)``.

    ``copies`` says how often the mix takes the document, at most ``ceil(cap)`` times.  Reruns
    agree, whatever the partitioning.  Null sources form one source; null sizes count 0;
    repeated rows are separate documents; columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    rows = docs.select(*kept, F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    # These names cannot clash with columns of the documents.
    targets = source_targets(rows.select("source", "size"), weights, cap).select(
        F.struct("source", "source_size", "n_docs", "target", "rate").alias("__mix"))
    draw = F.xxhash64(F.lit(seed), "doc_id", F.coalesce(F.col("text"), F.lit("")))
    mixed = (rows.withColumn("__draw", draw)
             .join(targets, F.col("source").eqNullSafe(F.col("__mix.source")))
             .withColumn("__stratum", F.pmod("__draw", F.ceil(F.col("__mix.n_docs") / ROWS_PER_STRATUM))))
    rank = F.row_number().over(Window.partitionBy("source", "__stratum").orderBy("size", "__draw"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "__stratum"), F.lit(1 << 30)) / float(1 << 30)
    whole = F.floor("__mix.rate")
    part = F.col("__mix.rate") - whole
    extra = F.floor(rank * part + start) - F.floor((rank - 1) * part + start)
    return mixed.select(*kept, "size", "__mix.source_size", "__mix.target", (whole + extra).cast("int").alias("copies"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Emit every document ``copies`` times."""
    columns = [c for c in mixed.columns if c != "copies"]
    return (mixed.where("copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*columns))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix weighted 1, 2, 3 over the sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return (mix_sources(docs, word_count(F.col("text")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))
