"""Reference data: per-model setting specs and payout constants, per-hall area rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTINGS = ("1", "2", "3", "4", "5", "6")
# Spec keys holding the '1/x' odds of each counter, and the payout percentage.
ODDS_KEYS = {"bb_odds": "BB_RATE", "rb_odds": "RB_RATE", "total_odds": "TOTAL_RATE",
             "grape_odds": "GRAPE_RATE"}
CONSTANT_COLUMNS = ("bb_pay", "rb_pay", "replay", "cherry_off", "cherry_on")


def parse_odds(c):
    """'1/x' -> x as a double; anything else -> null."""
    return F.regexp_extract(c, r"^\s*1\s*/\s*([0-9]+(?:\.[0-9]*)?)\s*$", 1).try_cast("double")


def parse_percent(c):
    """'x%' -> x / 100."""
    return F.regexp_extract(c, r"^\s*([0-9]+(?:\.[0-9]*)?)\s*%\s*$", 1).try_cast("double") / 100.0


def load_setting_specs(specs: DataFrame, constants: DataFrame) -> DataFrame:
    """One row per spec model and setting 1..6 with numeric odds, beside the model's
    payout constants (null when it has none).  Other top-level keys are ignored."""
    parsed = specs.select(
        "model_name",
        F.explode(F.from_json("spec_json", "map<string, map<string, string>>")).alias("key", "odds"))
    flat = parsed.filter(F.col("key").isin(*SETTINGS)).select(
        "model_name",
        F.col("key").cast("int").alias("setting"),
        *[parse_odds(F.col("odds")[src]).alias(dst) for dst, src in ODDS_KEYS.items()],
        parse_percent(F.col("odds")["MACHINE_RATE"]).alias("machine_rate"),
    )
    return flat.join(F.broadcast(constants.select("model_name", *CONSTANT_COLUMNS)), "model_name", "left")


def spec_arrays(flat_specs: DataFrame) -> DataFrame:
    """(model_name, spec) with ``spec`` the six settings' odds as an array ordered by
    setting, ready to be broadcast onto result rows."""
    return flat_specs.groupBy("model_name").agg(
        F.array_sort(F.collect_list(F.struct("setting", *ODDS_KEYS.keys()))).alias("spec"))


def load_area_rules(area_maps: DataFrame) -> DataFrame:
    """One row per rule of each hall's ordered area map; ``rule_order`` is 1-based."""
    return area_maps.select("hall_id", F.posexplode("rules").alias("pos", "rule")).select(
        "hall_id",
        (F.col("pos") + 1).cast("int").alias("rule_order"),
        F.col("rule.area").alias("area"),
        F.col("rule.start").alias("start"),
        F.col("rule.end").alias("end"),
    )
