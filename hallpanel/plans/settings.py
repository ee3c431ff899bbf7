"""Enriched panel and setting inference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.numeric import round_even
from ..operators import distributions as dist
from ..operators.features import (DEFAULT_CONSTANTS, bonus_rates, grape_estimates as grape_rows, grape_hits,
                                  grape_rate, with_calendar, with_constants)
from ..operators.inference import setting_posterior as posterior, smoothed_posterior as smoothed, with_spec
from ..operators.select import date_axis, event_days, family, in_window, keep_active
from ..sources.warehouse import Warehouse, catalogue
from .common import AS_OF, named_panel, results_with_names, specs, warehouse, with_area

RATES = ("bb_rate", "rb_rate", "total_rate", "medal_rate", "grape_rate")


def with_grape_rate(df: DataFrame, constants: DataFrame, cherry: str = "cherry_off", name: str = "grape_rate",
                    defaults: dict | None = None) -> DataFrame:
    """Add the rounded grape rate under ``cherry`` (null without constants or zero hits)."""
    rows = with_constants(df, constants, defaults)
    out = rows.withColumn(name, grape_rate(grape_hits(cherry)))
    return out.drop(*[c for c in out.columns if c.startswith("c_")])


def scored_rows(wh: Warehouse, rows: DataFrame, cherry: str = "cherry_off") -> DataFrame:
    """Rows with bonus rates, the grape rate (0 when undefined) and the setting posterior."""
    rated = with_grape_rate(bonus_rates(rows), wh.payout_constants, cherry)
    rated = rated.withColumn("grape_rate", F.coalesce("grape_rate", F.lit(0.0)))
    return posterior(with_spec(rated, specs(wh))).drop("spec")


def enrich(wh: Warehouse, rows: DataFrame, cherry: str = "cherry_off") -> DataFrame:
    """Bonus, medal and grape rates (0 where undefined), calendar parts, the unit's last
    digit, its area and ``p_high``: one row per input row, no shuffle of the facts
    beyond the dimension joins."""
    scored = scored_rows(wh, rows, cherry)
    filled = scored.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in RATES})
    return with_area(wh, with_calendar(filled))


def enriched_panel(spark: SparkSession, root: str) -> DataFrame:
    """Each result row with rates, grape rate, calendar parts, area and p_high."""
    wh = warehouse(spark, root)
    out = enrich(wh, named_panel(wh))
    return out.select("hall_id", "model_name", "unit_no", "date", "game", "bb", "rb", "medals", *RATES[:-1],
                      "grape_rate", "month", "day", "weekday", "year", "last_digit", "unit_last", "area", "p_high")


def grape_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Hidden grape wins and rate per row under both cherry assumptions."""
    wh = warehouse(spark, root)
    return grape_rows(results_with_names(wh), wh.payout_constants)


def setting_posterior(spark: SparkSession, root: str) -> DataFrame:
    """Posterior of settings 1..6 for every unit-day and the chance of setting 5 or 6."""
    wh = warehouse(spark, root)
    return scored_rows(wh, results_with_names(wh)).select(
        "hall_id", "unit_no", "date", "model_name", "probs", "p_high")


def smoothed_posterior(spark: SparkSession, root: str) -> DataFrame:
    """Floor-smoothed setting posterior per unit-day."""
    wh = warehouse(spark, root)
    rows = with_spec(results_with_names(wh), specs(wh))
    return smoothed(rows, wh.payout_constants).select("hall_id", "unit_no", "date", "model_name", "probs", "p_high")


def high_setting_units(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """On each hall-model's newest date, units with p_high >= threshold, ranked."""
    wh = warehouse(spark, root)
    rows = results_with_names(wh)
    newest = date_axis(rows).filter(F.col("idx_desc") == 1).select("hall_id", "model_name", "date")
    scored = scored_rows(wh, rows.join(newest, ["hall_id", "model_name", "date"])) \
        .filter(F.col("p_high") >= F.lit(threshold))
    w = Window.partitionBy("hall_id", "model_name").orderBy(F.col("p_high").desc())
    return scored.withColumn("rank", F.rank().over(w).cast("int")).select(
        "hall_id", "model_name", "unit_no", "date", "game", "p_high", "rank")


def model_setting_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mean posterior over the scored unit-days of each hall, model and month."""
    wh = warehouse(spark, root)
    post = scored_rows(wh, results_with_names(wh)).withColumn("month", F.date_format("date", "yyyy-MM"))
    is_scored = F.exists("probs", lambda p: p != 0)
    agg = post.groupBy("hall_id", "model_name", "month").agg(
        F.count("*").alias("unit_days"),
        F.count_if(is_scored).alias("scored"),
        *[F.avg(F.when(is_scored, F.col("probs")[s])).alias(f"_m{s}") for s in range(6)],
        F.avg(F.when(is_scored, F.col("p_high"))).alias("mean_p_high"))
    return agg.filter(F.col("scored") > 0).select(
        "hall_id", "model_name", "month", "unit_days", "scored",
        F.array(*[F.col(f"_m{s}") for s in range(6)]).alias("mix"), "mean_p_high")


def setting_predict(spark: SparkSession, root: str, as_of=AS_OF, digits=(1, 5)) -> DataFrame:
    """Mean p_high (cherry on) per hall, model, unit and event date over the recent weeks,
    for units active on the second newest date of the window."""
    wh = warehouse(spark, root)
    rows = in_window(family(named_panel(wh)), "notebook_history", as_of)
    active = keep_active(rows, nth=2)
    scored = scored_rows(wh, event_days(active, digits=digits), cherry="cherry_on")
    return scored.groupBy("hall_id", "model_name", "unit_no", "date").agg(
        round_even(F.avg("p_high"), 2).alias("p_high"))


def area_pooled_scores(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Units and the pooled bank of same-model units per area and date, each scored on
    its own sums: rates, grape rate (default constants) and smoothed p_high."""
    wh = warehouse(spark, root)
    rows = with_area(wh, in_window(family(named_panel(wh)), "pooled", as_of))
    keys = ["hall_id", "area", "model_name", "date", "unit_no"]
    pooled = rows.groupingSets([keys, keys[:-1]], *keys).agg(
        *[F.sum(m).alias(m) for m in ("game", "medals", "bb", "rb")],
        F.grouping("unit_no").cast("boolean").alias("is_pool"))
    rated = bonus_rates(pooled)
    rated = with_grape_rate(rated, wh.payout_constants, "cherry_off", defaults=DEFAULT_CONSTANTS)
    scored = smoothed(with_spec(rated, specs(wh)), wh.payout_constants)
    return scored.select("hall_id", "area", "model_name", "date", "unit_no", "is_pool", "game", "medals", "bb", "rb",
                         "bb_rate", "rb_rate", "total_rate", "medal_rate", "grape_rate", "p_high")


def sigma_bands(spark: SparkSession, root: str, k: float = 2.0) -> DataFrame:
    """Expected bonus count, spread and +-k sigma band per unit-day, setting and kind.

    The figures follow from the model and the number of games.  Unit-days that agree in both are put side by side, so
    that a stored result holds each figure once and not once per unit-day."""
    wh = warehouse(spark, root)
    rows = results_with_names(wh).filter("game > 0").select("hall_id", "model_name", "unit_no", "date", "game", "bb", "rb")
    known = rows.join(catalogue(wh.setting_specs.select("model_name")), "model_name", "left_semi")
    rows = with_spec(spread(known, "model_name", "game"), specs(wh)).sortWithinPartitions("model_name", "game")
    return dist.sigma_bands(rows, k).select(
        "hall_id", "unit_no", "date", "setting", "kind", "observed", "expected", "sigma", "low", "high",
        "low_odds", "high_odds", "inside")


def binomial_intervals(spark: SparkSession, root: str, levels=dist.LEVELS) -> DataFrame:
    """Central binomial count ranges per distinct (model, game), kind, setting and level.

    The distinct (model, game) pairs are bounded by the catalogue and the largest game
    count, not by the number of rows, so they are spread over a fixed number of tasks."""
    wh = warehouse(spark, root)
    games = results_with_names(wh).filter(F.col("game") > 0).select("model_name", "game").distinct()
    pairs = dist.kind_rows(with_spec(games, specs(wh)).filter(F.col("spec").isNotNull())
                           .withColumns({"bb": F.lit(None).cast("long"), "rb": F.lit(None).cast("long")}))
    pairs = pairs.select("model_name", "game", "kind", "setting", "odds") \
        .repartition(spark.sparkContext.defaultParallelism, "model_name", "game")
    return dist.binomial_intervals(pairs, levels).select(
        "model_name", "game", "kind", "setting", "level", "low", "high", "low_odds", "high_odds")


def rate_intervals(spark: SparkSession, root: str, level: float = 0.9) -> DataFrame:
    """Per unit over all its days: normal intervals of each setting's bonus probability."""
    wh = warehouse(spark, root)
    groups = results_with_names(wh).groupBy("hall_id", "model_name", "unit_no").agg(
        F.sum("game").alias("game"), F.sum("bb").alias("bb"), F.sum("rb").alias("rb")).filter(F.col("game") != 0)
    with_specs = with_spec(groups, specs(wh)).filter(F.col("spec").isNotNull())
    return dist.rate_intervals(with_specs, level).select(
        "hall_id", "model_name", "unit_no", "kind", "setting", F.col("game").alias("games"), "observed_odds",
        "low_p", "high_p", "low_odds", "high_odds", "inside")


def bonus_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of bonus counts per model and game bucket beside the binomial expectation."""
    wh = warehouse(spark, root)
    return dist.bonus_count_distribution(results_with_names(wh), specs(wh))
