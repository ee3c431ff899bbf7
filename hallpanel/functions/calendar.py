"""Calendar parts and the report date windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(str(value)))


def calendar_parts(date) -> dict[str, Column]:
    """month 'yyyy-MM', day of month, weekday (Monday 0), year and the day's last digit."""
    d = col_(date)
    return {
        "month": F.date_format(d, "yyyy-MM"),
        "day": F.dayofmonth(d),
        "weekday": F.weekday(d),
        "year": F.year(d),
        "last_digit": (F.dayofmonth(d) % 10).cast("string"),
    }


# Inclusive date range of each report kind for a run date ``as_of``.
def window_bounds(kind: str, as_of) -> tuple[Column, Column]:
    a = as_date(as_of)
    month_start = F.trunc(a, "month")
    bounds = {
        "rate_daily": (F.last_day(F.add_months(a, -6)), a),
        "rate_standalone": (F.last_day(F.add_months(a, -6)), F.last_day(F.add_months(a, -1))),
        "history": (F.date_sub(a, 38), a),
        "history_standalone": (F.date_sub(a, 36), a),
        "notebook_rate": (F.add_months(month_start, -6), a),
        "month_report": (F.add_months(month_start, -100), a),
        "notebook_history": (F.date_sub(F.add_months(month_start, -1), 6), a),
        "unit_grid": (F.add_months(month_start, -1), F.last_day(a)),
        "pooled": (F.date_sub(a, 360), F.date_sub(a, 345)),
    }
    return bounds[kind]


WINDOW_KINDS = ("rate_daily", "rate_standalone", "history", "history_standalone", "notebook_rate",
                "month_report", "notebook_history", "unit_grid", "pooled")
