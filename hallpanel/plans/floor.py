"""How a hall treats its floor: seats, neighbouring units, new machines and pooled banks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import medal_rate
from ..operators import series as ser
from ..operators.areas import assign_area
from ..operators.select import FAMILY, family, in_window
from .common import AS_OF, results_with_names, warehouse, with_area

BANK = ("hall_id", "area", "model_name")


def seat_pattern_rates(spark: SparkSession, root: str) -> DataFrame:
    """Payout by unit-number ending, repeated digits, match with the date and place in the bank.

    Rows shrink to at most two per unit (date matches or not) before patterns multiply them."""
    wh = warehouse(spark, root)
    last = F.col("unit_no") % 10
    units = wh.unit_results.groupBy("hall_id", "unit_no", (last == F.dayofmonth("date") % 10).alias("_match")).agg(
        F.count("*").alias("unit_days"), F.sum("game").alias("game"), F.sum("medals").alias("medals"))

    bank = Window.partitionBy("hall_id", "rule_order")
    from_ends = F.least(F.row_number().over(bank.orderBy("unit_no")), F.row_number().over(bank.orderBy(F.desc("unit_no"))))
    places = assign_area(units.select("hall_id", "unit_no").distinct(), wh.area_maps) \
        .filter(F.col("rule_order").isNotNull()).select("hall_id", "unit_no", from_ends.cast("string").alias("_place"))

    def yes_no(condition):
        return F.when(condition, "yes").otherwise("no")

    repeated = (F.col("unit_no") >= 10) & (last == F.floor(F.col("unit_no") / 10) % 10)
    values = {"last_digit": last.cast("string"), "repdigit": yes_no(repeated), "date": yes_no(F.col("_match")),
              "corner": F.col("_place")}
    seats = units.join(places, ["hall_id", "unit_no"], "left").select(
        "hall_id", "unit_days", "game", "medals",
        F.explode(F.create_map(*[x for name, value in values.items() for x in (F.lit(name), value)]))
        .alias("pattern", "value")).filter(F.col("value").isNotNull())
    rates = seats.groupBy("hall_id", "pattern", "value").agg(
        *[F.sum(c).alias(c) for c in ("unit_days", "game", "medals")]).withColumn("medal_rate", medal_rate("medals", "game"))

    # Every row has exactly one 'date' value, so these add up to the hall's total.
    hall = Window.partitionBy("hall_id")
    total = [F.sum(F.when(F.col("pattern") == "date", F.col(c))).over(hall) for c in ("medals", "game")]
    return rates.withColumn("lift", F.col("medal_rate") - medal_rate(*total)).select(
        "hall_id", "pattern", "value", "unit_days", "game", "medals", "medal_rate", "lift")


def neighbour_runs(spark: SparkSession, root: str, target: float = 1.05, min_length: int = 3) -> DataFrame:
    """Stretches of at least ``min_length`` neighbouring units of one area whose rate reached
    ``target`` on the same day.

    Every unit-day gets its place in the line of its hall and day; only winning ones go on.
    Winners of one area are consecutive as long as place and count rise together."""
    wh = warehouse(spark, root)
    line = Window.partitionBy("hall_id", "date").orderBy("unit_no", "result_id")
    winners = results_with_names(wh).withColumn("_place", F.row_number().over(line)) \
        .filter(medal_rate("medals", "game") >= F.lit(target))
    counted = Window.partitionBy("hall_id", "date", "area").orderBy("_place")
    runs = with_area(wh, winners).withColumn("_run", F.col("_place") - F.row_number().over(counted)) \
        .groupBy("hall_id", "date", "area", "_run").agg(
            F.min("unit_no").alias("first_unit"), F.max("unit_no").alias("last_unit"), F.count("*").alias("units"),
            F.sort_array(F.collect_set("model_name")).alias("models"),
            F.sum("game").alias("game"), F.sum("medals").alias("medals"))
    return runs.filter(F.col("units") >= min_length).select(
        "hall_id", "date", "first_unit", "last_unit", "area", "units", "models", "game", "medals",
        medal_rate("medals", "game").alias("medal_rate"))


def new_machine_rates(spark: SparkSession, root: str, settle: int = 30) -> DataFrame:
    """Payout of newly installed machines in their first week, first month and later, beside the
    hall's settled machines on the same dates.

    A unit's series of one model is new when it starts at least ``settle`` days after its hall."""
    wh = warehouse(spark, root)
    rows = results_with_names(wh).select("hall_id", "model_name", "unit_no", "date", "game", "medals")
    series = ["hall_id", "model_name", "unit_no"]
    starts = rows.groupBy(*series).agg(F.min("date").alias("_first"))
    hall_start = F.min("_first").over(Window.partitionBy("hall_id"))
    starts = starts.withColumn("_new", F.datediff("_first", hall_start) >= settle)
    age = F.datediff("date", "_first")
    period = F.when(age < 7, "week").when(age < 30, "month").otherwise("later")
    aged = rows.join(starts, series).withColumn("period", F.when(F.col("_new"), period))

    keys = ["hall_id", "model_name", "period"]
    new = aged.filter("_new")
    rates = new.groupBy(*keys).agg(
        F.countDistinct("unit_no").alias("units"), F.count("*").alias("unit_days"),
        F.sum("game").alias("game"), F.sum("medals").alias("medals"))
    settled_days = aged.filter("not _new").groupBy("hall_id", "date").agg(
        F.sum("game").alias("_game"), F.sum("medals").alias("_medals"))
    settled = new.select(*keys, "date").distinct().join(settled_days, ["hall_id", "date"]).groupBy(*keys).agg(
        medal_rate(F.sum("_medals"), F.sum("_game")).alias("settled_rate"))
    return rates.join(settled, keys, "left").withColumn("medal_rate", medal_rate("medals", "game")).select(
        *keys, "units", "unit_days", "game", "medals", "medal_rate", "settled_rate",
        (F.col("medal_rate") - F.col("settled_rate")).alias("lift"))


def area_pool_ranks(spark: SparkSession, root: str, as_of=AS_OF, substring: str = FAMILY) -> DataFrame:
    """The 7-date medal sum and the daily ranks of each unit and of its bank as a whole."""
    wh = warehouse(spark, root)
    rows = with_area(wh, in_window(family(results_with_names(wh), substring), "pooled", as_of))
    keys = [*BANK, "date", "unit_no"]
    pooled = rows.groupingSets([keys, keys[:-1]], *keys).agg(
        F.sum("game").alias("game"), F.sum("medals").alias("medals"),
        F.grouping("unit_no").cast("boolean").alias("is_pool"))
    summed = ser.rolling_sums(pooled, (7,), series=(*BANK, "is_pool", "unit_no"), axis_keys=BANK)
    ranks = {"rank_sum7": "sum7", "rank_game": "game"}
    ranked = ser.daily_ranks(summed, ranks, peers=(*BANK, "date", "is_pool"))
    return ranked.select(*keys, "is_pool", "game", "medals", "sum7",
                         *[F.when(~F.col("is_pool"), F.col(r)).alias(r) for r in ranks])
