"""Chance of a yes/no outcome, learned from past shares by shrunken effects.

The forecast starts from each model's share.  Then come the effects of hall and day digit, hall and weekday, hall and
model, and single units, each on what the ones before it leave unexplained.  An effect multiplies the odds by
``(seen + k) / (expected + k)``.  How strongly it is shrunk, ``k``, follows from how much groups differ beyond chance,
so an effect that the data do not show stays out of the forecast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.warehouse import catalogue

EFFECTS = (("hall_id", "digit"), ("hall_id", "weekday"), ("hall_id", "model_name"), ("hall_id", "model_name", "unit_no"))


def with_day_parts(rows: DataFrame) -> DataFrame:
    """Add the last digit of the day of month and the weekday of ``date``."""
    return rows.withColumns({"digit": F.dayofmonth("date") % 10, "weekday": F.weekday("date")})


def outcome_counts(rows: DataFrame, known: Column, outcome: Column) -> DataFrame:
    """``n`` and ``seen`` (known rows, and those with the outcome) per unit, day digit and weekday."""
    return with_day_parts(rows).groupBy("hall_id", "model_name", "unit_no", "digit", "weekday").agg(
        F.count_if(known).alias("n"), F.count_if(known & outcome).alias("seen")).filter("n > 0")


def shrinkage(groups: DataFrame) -> float | None:
    """``k`` for groups of ``seen``, ``expected`` and ``variance``, or None if they differ no more than chance explains."""
    row = groups.agg(F.sum((F.col("seen") - F.col("expected")) ** 2 - F.col("variance")).alias("excess"),
                     F.sum(F.col("expected") ** 2).alias("scale")).first()
    return row["scale"] / row["excess"] if row["excess"] and row["excess"] > 0 else None


def learn_chances(counts: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``chance`` to rows with the effects' key columns, learned from ``outcome_counts``.

    ``keep`` stores an intermediate table under a name and reads it back.  Unknown groups have no effect; a model
    without known rows has the share of all models."""
    shares = keep(counts.groupBy("model_name").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "model-shares")
    every = shares.agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")).first()
    overall = ((every["seen"] or 0) + 0.5) / ((every["n"] or 0) + 1)
    by_model = catalogue(shares.select("model_name", ((F.col("seen") + 0.5) / (F.col("n") + 1)).alias("_share")))
    factors: list[tuple[tuple[str, ...], DataFrame]] = []

    def add_chance(rows: DataFrame) -> DataFrame:
        share = F.coalesce("_share", F.lit(overall))
        out = rows.join(by_model, "model_name", "left").withColumn("_odds", share / (1 - share)).drop("_share")
        for keys, table in factors:
            out = out.join(table, list(keys), "left").withColumn(
                "_odds", F.col("_odds") * F.coalesce("_factor", F.lit(1.0))).drop("_factor")
        return out.withColumn("chance", F.col("_odds") / (1 + F.col("_odds"))).drop("_odds")

    for keys in EFFECTS:
        p = F.col("chance")
        groups = keep(add_chance(counts).groupBy(*keys).agg(
            F.sum("seen").alias("seen"), F.sum(F.col("n") * p).alias("expected"),
            F.sum(F.col("n") * p * (1 - p)).alias("variance")), "effect-" + "-".join(keys))
        k = shrinkage(groups)
        if k is not None:
            factors.append((keys, groups.select(*keys, ((F.col("seen") + k) / (F.col("expected") + k)).alias("_factor"))))
    return add_chance
