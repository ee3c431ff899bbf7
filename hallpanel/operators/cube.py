"""Ratio-of-sums cubes with row, column and grand totals in one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import games_per, medal_rate

MEASURES = ("game", "medals", "bb", "rb")


def rate_cube(df: DataFrame, rows: list[str], column: str, margins: bool = True,
              hall: str = "hall_id", measures=MEASURES) -> DataFrame:
    """Sums of the counters per (hall, rows..., column) cell, plus - with ``margins`` -
    row totals (column aggregated), column totals (rows aggregated) and the grand total.

    One ``GROUPING SETS`` aggregate: Spark expands each row once per set and combines
    partially before the single shuffle.  ``is_total_row`` / ``is_total_col`` come from
    ``grouping()``, so a null key in the data is never mistaken for a total.  Rates are
    ratios of the cell's sums, in the margins too.
    """
    keys = [hall, *rows, column]
    sets = [keys]
    if margins:
        sets += [[hall, *rows], [hall, column], [hall]]
    sums = [F.sum(m).alias(m) for m in measures]
    grouped = df.groupingSets(sets, *keys).agg(
        *sums,
        F.grouping(rows[0]).cast("boolean").alias("is_total_row"),
        F.grouping(column).cast("boolean").alias("is_total_col"),
    )
    return grouped


def with_rates(df: DataFrame) -> DataFrame:
    """medal_rate r(.,3), rb_rate and total_rate r(.,1) from summed counters."""
    return df.withColumns({
        "medal_rate": medal_rate("medals", "game"),
        "rb_rate": games_per("game", "rb"),
        "total_rate": games_per("game", F.col("bb") + F.col("rb")),
    })
