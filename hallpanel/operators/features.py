"""Derived per-row measures: bonus rates, medal rate, grape estimate, calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_parts
from ..functions.numeric import games_per, medal_rate, ratio, round_even
from ..sources.reference import CONSTANT_COLUMNS
from ..sources.warehouse import catalogue

# Payout constants assumed for models without their own (medals per BB and RB, and
# medals per game from replays and cherries).
DEFAULT_CONSTANTS = {"bb_pay": 240.0, "rb_pay": 95.0, "replay": 0.4, "cherry_off": 0.06, "cherry_on": 0.06}


def with_constants(df: DataFrame, constants: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Attach the model's payout constants (``c_*`` columns), or ``defaults`` when given."""
    c = catalogue(constants.select("model_name", *[F.col(k).alias("c_" + k) for k in CONSTANT_COLUMNS]))
    out = df.join(c, "model_name", "left")
    if defaults:
        out = out.withColumns({"c_" + k: F.coalesce(F.col("c_" + k), F.lit(float(v))) for k, v in defaults.items()})
    return out


def grape_hits(cherry: str = "cherry_off") -> F.Column:
    """Hidden 8-medal wins backed out of the medal balance:
    (M + 3G - BB*bb_pay - RB*rb_pay - G*replay - G*cherry) / 8."""
    g = F.col("game").cast("double")
    return (F.col("medals") + F.lit(3.0) * g - F.col("bb") * F.col("c_bb_pay") - F.col("rb") * F.col("c_rb_pay")
            - g * F.col("c_replay") - g * F.col("c_" + cherry)) / F.lit(8.0)


def grape_rate(hits: F.Column) -> F.Column:
    """Games per grape win, 2 decimals; null for zero or null hits."""
    return round_even(ratio(F.col("game"), hits), 2)


def bonus_rates(df: DataFrame) -> DataFrame:
    """Games per BB, per RB and per bonus (1 decimal) and the medal rate (3 decimals)."""
    return df.withColumns({
        "bb_rate": games_per("game", "bb"),
        "rb_rate": games_per("game", "rb"),
        "total_rate": games_per("game", F.col("bb") + F.col("rb")),
        "medal_rate": medal_rate("medals", "game"),
    })


def bonus_probabilities(df: DataFrame, digits: int = 6) -> DataFrame:
    """The reciprocal form of the bonus rates: BB, RB and any-bonus counts per game."""
    return df.withColumns({
        "bb_prob": round_even(ratio("bb", "game"), digits),
        "rb_prob": round_even(ratio("rb", "game"), digits),
        "total_prob": round_even(ratio(F.col("bb") + F.col("rb"), "game"), digits),
    })


def with_calendar(df: DataFrame) -> DataFrame:
    parts = calendar_parts("date")
    return df.withColumns({**parts, "unit_last": F.substring(F.col("unit_no").cast("string"), -1, 1)})


def grape_estimates(df: DataFrame, constants: DataFrame) -> DataFrame:
    """Rows of models with constants, with grape hits and rates under both cherry values."""
    c = catalogue(constants.select("model_name", *[F.col(k).alias("c_" + k) for k in CONSTANT_COLUMNS]))
    rows = df.join(c, "model_name")
    return rows.select(
        "hall_id", "unit_no", "date", "model_name",
        grape_hits("cherry_off").alias("hits_off"),
        grape_rate(grape_hits("cherry_off")).alias("grape_rate_off"),
        grape_hits("cherry_on").alias("hits_on"),
        grape_rate(grape_hits("cherry_on")).alias("grape_rate_on"),
    )
