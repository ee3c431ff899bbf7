"""Rolling windows, ranks, areas, thresholds and report windows on literal rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hallpanel.functions.calendar import window_bounds
from hallpanel.plans import  reports

from .tiny import write_warehouse


def day(n):
    return dt.date(2025, 6, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def series_root(spark, tmp_path_factory):
    # Made-up hall: units 1001-1003 of one model.  Day 3 is closed (no rows at all); unit
    # 1002 misses day 5 while the others report; units tie on day 0.
    rows = []
    for d in range(10):
        if d == 3:
            continue
        for unit, medals in ((1001, -100), (1002, -100), (1003, 50)):
            if unit == 1002 and d == 5:
                continue
            rows.append((1, 1, unit, day(d), 1000 + d, 3, 3, medals * (1 if d else 1) + (0 if d == 0 else d)))
    return write_warehouse(spark, str(tmp_path_factory.mktemp("series")), rows)


def test_exact_threshold_is_a_hit(spark, tmp_path):
    # Made-up rows: (150 + 3 * 1000) / (3 * 1000) = 1.05 exactly, (100 + 3000) / 3000 is below.
    rows = [(1, 1, 1001, dt.date(2025, 6, 10), 1000, 1, 1, 150), (1, 1, 1002, dt.date(2025, 6, 10), 1000, 1, 1, 100)]
    root = write_warehouse(spark, str(tmp_path), rows)
    hits = {(r["kind"], r["unit_no"], r["day"]): r["hits"] for r in reports.threshold_hits(spark, root).collect()}
    assert hits[("unit", 1001, None)] == 1 and hits[("unit", 1002, None)] == 0
    assert hits[("day", None, 10)] == 1


def test_january_windows_are_ordinary(spark):
    row = spark.range(1).select(*[c.alias(n) for c, n in zip(window_bounds("rate_standalone", "2025-01-15"),
                                                               ("start", "end"))]).first()
    assert (row["start"], row["end"]) == (dt.date(2024, 7, 31), dt.date(2024, 12, 31))


def test_margins_equal_regrouped_sums(spark, sf001):
    cube = reports.rate_cube_report(spark, sf001)
    cells = cube.filter(~F.col("is_total_row") & ~F.col("is_total_col"))
    by_model = cells.groupBy("hall_id", "model_name").agg(F.sum("game").alias("g"))
    totals = cube.filter(F.col("is_total_col") & ~F.col("is_total_row")).select("hall_id", "model_name", "game")
    assert by_model.join(totals, ["hall_id", "model_name"]).filter(F.col("g") != F.col("game")).count() == 0
    assert cube.filter(F.col("is_total_row") & F.col("is_total_col")).count() == cells.select("hall_id").distinct().count()
