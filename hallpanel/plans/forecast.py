"""Forecasts for planning visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..operators.forecast import learn_chances, outcome_counts, with_day_parts
from ..operators.select import family
from ..sources.warehouse import catalogue, join_halls
from .common import results_with_names, staged, warehouse
from .settings import scored_rows

FORECAST_FROM = dt.date(2025, 5, 20)


def high_setting_forecast(spark: SparkSession, root: str, as_of=FORECAST_FROM, horizon: int = 31) -> DataFrame:
    """The chance that each family unit is set high (p_high >= 0.5) on each of the ``horizon`` days after ``as_of``.

    Learned from the scored unit-days up to ``as_of``; later rows are never read.  Covers the units that stood in their
    hall on its newest day by then."""
    wh = warehouse(spark, root)
    past = results_with_names(wh).filter(F.col("date") <= as_date(as_of))
    rows = family(past).join(catalogue(wh.setting_specs.select("model_name")), "model_name", "left_semi")
    scored = scored_rows(wh, rows)
    counts = staged(spark, outcome_counts(scored, F.array_max("probs") > 0, F.col("p_high") >= 0.5), "forecast-counts")
    add_chance = learn_chances(counts, lambda table, name: staged(spark, table, name))
    newest = wh.unit_results.filter(F.col("date") <= as_date(as_of)).groupBy("hall_id").agg(F.max("date").alias("newest"))
    units = join_halls(rows.select("hall_id", "model_name", "unit_no", "date"), newest).filter("date = newest") \
        .select("hall_id", "model_name", "unit_no").distinct()
    first = F.date_add(as_date(as_of), 1)
    days = units.withColumn("date", F.explode(F.sequence(first, F.date_add(first, horizon - 1))))
    return add_chance(with_day_parts(days)).select("hall_id", "model_name", "unit_no", "date", "chance")
