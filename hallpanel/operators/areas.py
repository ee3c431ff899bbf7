"""Area ("island") assignment: an ordered range lookup of unit numbers per hall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import join_halls

DEFAULT_AREA = "other"


def numbered_rules(rules_col) -> F.Column:
    """The rule array with each rule's 1-based position attached."""
    return F.transform(rules_col, lambda r, i: F.struct(
        (i + 1).cast("int").alias("rule_order"), r["area"].alias("area"),
        r["start"].alias("start"), r["end"].alias("end")))


def assign_area(df: DataFrame, area_maps: DataFrame, default: str = DEFAULT_AREA) -> DataFrame:
    """Add ``area`` and ``rule_order`` to rows with (hall_id, unit_no).

    The hall's rule array is joined on (one row per hall, so the join never fans out) and filtered to rules with start <= unit_no <= end; the first in list order wins.
    Rules with a null bound never match.  Unmatched units get ``default``.
    """
    maps = area_maps.select("hall_id", numbered_rules(F.col("rules")).alias("_rules"))
    joined = join_halls(df, maps, "left")
    hit = F.get(F.filter("_rules", lambda r: (r["start"] <= F.col("unit_no")) & (F.col("unit_no") <= r["end"])), 0)
    return joined.withColumn("_hit", hit).select(
        *[c for c in df.columns],
        F.coalesce(F.col("_hit.area"), F.lit(default)).alias("area"),
        F.col("_hit.rule_order").alias("rule_order"),
    )
