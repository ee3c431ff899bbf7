"""Star join, row selection, report windows, event days, active units and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import as_date, window_bounds
from ..functions.text import ascii_lower
from ..sources.warehouse import join_halls, model_names

# Reports on the flagship machine family keep models whose name contains this text.
FAMILY = "クラウン"
RESULT_COLUMNS = ("hall_id", "model_name", "unit_no", "date", "game", "bb", "rb", "medals")


def with_model_name(results: DataFrame, models: DataFrame) -> DataFrame:
    """Attach ``model_name``; rows of unknown models are dropped (inner join)."""
    return results.join(model_names(models), "model_id")


def known_halls(results: DataFrame, halls: DataFrame) -> DataFrame:
    """Keep rows whose hall is in the hall dimension (a semi join; no columns added)."""
    return join_halls(results, halls.select("hall_id"), "left_semi")


def star_join(results: DataFrame, halls: DataFrame, models: DataFrame) -> DataFrame:
    """Results with ``hall_name`` and ``model_name``; rows missing from either dimension drop."""
    named = with_model_name(results, models)
    return join_halls(named, halls.select("hall_id", F.col("name").alias("hall_name")))


def panel(results: DataFrame, halls: DataFrame, models: DataFrame) -> DataFrame:
    """The 8-column panel every report starts from: known halls and models only."""
    return with_model_name(known_halls(results, halls), models).select(*RESULT_COLUMNS)


def family(df: DataFrame, substring: str = FAMILY) -> DataFrame:
    """Rows whose model name contains ``substring`` (binary comparison)."""
    return df.filter(F.col("model_name").contains(substring))


def select_results(df: DataFrame, hall_id=None, start=None, end=None, model_like: str | None = None) -> DataFrame:
    """Hall equality, inclusive date range and a model substring that ignores ASCII case."""
    if hall_id is not None:
        df = df.filter(F.col("hall_id") == F.lit(hall_id))
    if start is not None:
        df = df.filter(F.col("date") >= as_date(start))
    if end is not None:
        df = df.filter(F.col("date") <= as_date(end))
    if model_like is not None:
        df = df.filter(ascii_lower(F.col("model_name")).contains(model_like.translate(
            str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))))
    return df


def search_halls(halls: DataFrame, terms) -> DataFrame:
    """For each term the lowest hall_id whose name contains it, ASCII case ignored."""
    name = ascii_lower(F.col("name"))
    found = halls.agg(*[F.min(F.when(name.contains(ascii_lower(F.lit(term))), F.col("hall_id"))).alias(f"_{i}")
                        for i, term in enumerate(terms)])
    return found.select(F.explode(F.array(*found.columns)).alias("hall_id")).filter("hall_id is not null").distinct()


def in_window(df: DataFrame, kind: str, as_of, date_col: str = "date") -> DataFrame:
    """Rows inside the inclusive date range of report ``kind`` for run date ``as_of``."""
    start, end = window_bounds(kind, as_of)
    return df.filter(F.col(date_col).between(start, end))


def event_days(df: DataFrame, digits=(1, 5), days=None, date_col: str = "date") -> DataFrame:
    """Rows on the given days of the month, or (without days) days ending in ``digits``."""
    dom = F.dayofmonth(date_col)
    if days is not None:
        return df.filter(dom.isin(*[int(d) for d in days]))
    return df.filter((dom % 10).isin(*[int(d) for d in digits]))


def date_axis(df: DataFrame, keys=("hall_id", "model_name")) -> DataFrame:
    """Dates on which each (hall, model) has any row, numbered oldest first (``idx``)
    and newest first (``idx_desc``).  Computed on distinct dates, so each window
    partition holds at most one row per calendar day."""
    dates = df.select(*keys, "date").distinct()
    return dates.select(
        *keys, "date",
        F.dense_rank().over(Window.partitionBy(*keys).orderBy("date")).alias("idx"),
        F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col("date").desc())).alias("idx_desc"),
    )


def unit_months(df: DataFrame) -> DataFrame:
    """The months in which each unit has rows, with its days as the bits of ``days`` (bit 0 is the 1st)."""
    return df.groupBy("hall_id", "model_name", "unit_no", F.trunc("date", "month").alias("month")).agg(
        F.bit_or(F.expr("shiftleft(1, dayofmonth(date) - 1)")).alias("days")).filter("month is not null")


def active_units(df: DataFrame, nth: int = 1) -> DataFrame:
    """Units with a row on the nth newest date of their (hall, model).

    ``df`` is reduced to one row per unit and month; the dates of the hall's model and the units that
    have the nth newest both come from those rows, so ``df`` is read and shuffled once."""
    months = unit_months(df)
    has_day = F.transform(F.sequence(F.lit(0), F.lit(30)), lambda i: F.when(
        F.call_function("getbit", F.col("days"), i) == 1, F.date_add("month", i)))
    dates = months.groupBy("hall_id", "model_name", "month").agg(F.bit_or("days").alias("days")) \
        .select("hall_id", "model_name", F.explode(F.array_compact(has_day)).alias("date"))
    newest = dates.groupBy("hall_id", "model_name").agg(
        F.get(F.sort_array(F.collect_list("date"), asc=False), F.lit(nth - 1)).alias("target_date"))
    on_target = (F.col("month") == F.trunc("target_date", "month")) \
        & F.expr("getbit(days, dayofmonth(target_date) - 1) = 1")
    return months.join(newest, ["hall_id", "model_name"]).filter(on_target).select(
        "hall_id", "model_name", "unit_no", "target_date")


def keep_active(df: DataFrame, nth: int = 1, basis: DataFrame | None = None) -> DataFrame:
    """Rows of units that are active (see ``active_units``) on ``basis`` (default ``df``).

    Rows without a unit number are dropped, but count for the dates of ``basis``.  The null-safe comparison keeps
    Spark from filtering them in one of the two uses of ``basis``, which would then be read twice."""
    active = active_units(basis if basis is not None else df, nth).select(
        F.col("hall_id").alias("_hall"), F.col("model_name").alias("_model"), F.col("unit_no").alias("_unit"))
    same_unit = (F.col("hall_id") == F.col("_hall")) & (F.col("model_name") == F.col("_model")) \
        & F.col("unit_no").eqNullSafe(F.col("_unit"))
    return df.filter("unit_no is not null").join(active, same_unit, "left_semi")


def missing_dates(halls: DataFrame, results: DataFrame, start, end) -> DataFrame:
    """Calendar days in [start, end] on which a hall has no result row, with the count."""
    days = halls.select("hall_id", F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))
    present = results.select("hall_id", "date").distinct()
    gaps = days.join(present, ["hall_id", "date"], "left_anti")
    return gaps.withColumn("missing_days", F.count("*").over(Window.partitionBy("hall_id")))
