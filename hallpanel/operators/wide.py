"""Long reports to wide layouts, and stacking report blocks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(report: DataFrame, keys: list[str], column: str, values: list, metrics: list[str],
            total_flag: str | None = "is_total_col", reverse: bool = False) -> DataFrame:
    """Pivot ``column`` into one column per value (``<value>_<metric>``, or ``<value>`` for a
    single metric), plus ``total`` columns from rows flagged ``total_flag``.

    The pivot values are passed in, so Spark does not scan for them and the schema never
    depends on the data; ``reverse`` lists them newest (largest) first."""
    ordered = sorted(values, reverse=reverse)
    slot = F.col(column).cast("string")
    if total_flag:
        slot = F.when(F.col(total_flag), F.lit("total")).otherwise(slot)
    names = [str(v) for v in ordered] + (["total"] if total_flag else [])
    aggs = [F.first(m).alias(m) for m in metrics]
    wide = report.withColumn("_slot", slot).groupBy(*keys).pivot("_slot", names).agg(*aggs)
    if len(metrics) == 1:
        return wide
    return wide.select(*keys, *[F.col(f"{n}_{m}") for n in names for m in metrics])


def stack_reports(*blocks: DataFrame) -> DataFrame:
    """Union report blocks by column name; columns a block lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), blocks)
