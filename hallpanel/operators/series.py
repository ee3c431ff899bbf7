"""Per-unit time series: gap-aware rolling sums, daily ranks and the rank backtest.

The time axis of a (hall, model) is the list of dates on which it has any row, so a
closed day is skipped while one unit's absence on an open day breaks its windows.  The
axis is numbered on *distinct* dates (one small window per hall-model) and joined back,
then every rolling window is partitioned by the unit series: no window ever holds a
whole hall, however large one hall grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .select import date_axis

# A unit series.  Its area is a function of (hall, unit), so partitioning by these three
# keys gives exactly the (hall, area, model, unit) series, and the area can be attached
# after the windows, once the rows are spread over the shuffle partitions.
SERIES = ("hall_id", "model_name", "unit_no")
AXIS = ("hall_id", "model_name")
PEERS = ("hall_id", "model_name", "date")


def with_axis_index(df: DataFrame, axis_keys=AXIS) -> DataFrame:
    axis = date_axis(df, axis_keys).select(*axis_keys, "date", "idx")
    return df.join(axis, [*axis_keys, "date"])


def rolling_sums(df: DataFrame, windows=(3, 5, 7), value: str = "medals", series=SERIES,
                 axis_keys=AXIS) -> DataFrame:
    """Add ``sum{n}``: the series' ``value`` over the n axis dates ending at the row,
    null unless the series has a non-null value on each of them.  Adds ``idx``."""
    rows = df if "idx" in df.columns else with_axis_index(df, axis_keys)
    out = {}
    for n in windows:
        w = Window.partitionBy(*series).orderBy("idx").rangeBetween(-(n - 1), 0)
        out[f"sum{n}"] = F.when(F.count(value).over(w) == n, F.sum(value).over(w))
    return rows.withColumns(out)


def daily_ranks(df: DataFrame, ranks: dict[str, str], peers=PEERS) -> DataFrame:
    """Ascending minimum rank of each column among the row's peers (rank 1 = smallest,
    ties share the lowest rank); nulls rank last and are reported as 0."""
    out = {}
    for name, column in ranks.items():
        w = Window.partitionBy(*peers).orderBy(F.col(column).asc_nulls_last())
        out[name] = F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.rank().over(w)).cast("int")
    return df.withColumns(out)


def trim_warmup(df: DataFrame, n: int = 6) -> DataFrame:
    """Drop each hall-model's oldest ``n`` axis dates, which cannot carry a full window."""
    return df.filter(F.col("idx") > n)


def rank_backtest(df: DataFrame, days: int = 29, lookback: int = 7) -> DataFrame:
    """Order units by their medals over calendar days D-lookback..D-1 (ascending, ties
    by unit number) on each of a hall-model's ``days`` newest dates D, and total the
    medals on D by sort position."""
    epoch = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    unit = Window.partitionBy("hall_id", "model_name", "unit_no").orderBy("_day") \
        .rangeBetween(-lookback, -1)
    targets = date_axis(df).filter(F.col("idx_desc") <= days).select("hall_id", "model_name", "date")
    since = targets.groupBy("hall_id", "model_name").agg(F.date_sub(F.min("date"), lookback).alias("_since"))
    rows = df.join(since, ["hall_id", "model_name"]).filter("date >= _since").withColumn("_day", epoch) \
        .withColumn("lookback", F.coalesce(F.sum("medals").over(unit), F.lit(0)))
    on_target = rows.join(targets, ["hall_id", "model_name", "date"])
    order = Window.partitionBy("hall_id", "model_name", "date").orderBy("lookback", "unit_no")
    placed = on_target.withColumn("position", F.row_number().over(order).cast("int"))
    return placed.groupBy("hall_id", "model_name", "position").agg(
        F.count("*").alias("days"), F.sum("medals").alias("medals"))
