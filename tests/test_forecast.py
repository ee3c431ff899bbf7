"""The forecast of high settings: better than past shares, blind to later rows, and right about one strong habit."""

import datetime as dt
import os

import duckdb
import pytest

from hallpanel.operators.forecast import learn_chances, with_day_parts
from hallpanel.plans.forecast import high_setting_forecast
from hallpanel.plans.settings import setting_posterior
from hallpanel.session import checkpointed

from .conftest import data_dir
from .tiny import write_warehouse


def test_forecast_beats_the_models_past_shares(spark, tmp_path):
    root, as_of = str(data_dir() / "sf0.1"), "2025-05-20"
    high_setting_forecast(spark, root, as_of).write.parquet(f"{tmp_path}/forecast")
    setting_posterior(spark, root).write.parquet(f"{tmp_path}/posterior")
    rows, ours, shares = duckdb.sql(f"""
        with scored as (select *, p_high >= 0.5 as high from '{tmp_path}/posterior/*.parquet' where list_sum(probs) > 0),
        past as (select model_name, avg(high::int) as share from scored where date <= '{as_of}' group by model_name)
        select count(*), avg(-ln(if(high, chance, 1 - chance))), avg(-ln(if(high, share, 1 - share)))
        from '{tmp_path}/forecast/*.parquet' join scored using (hall_id, model_name, unit_no, date) join past using (model_name)
        """).fetchall()[0]
    assert rows >= 5000 and ours < 0.99 * shares


@pytest.fixture(scope="module")
def results():
    """Made-up results of one hall: many bonuses on days ending in 7, few on others."""
    days = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(150)]
    return [(1, 2, unit, day, 8000, 34 if day.day % 10 == 7 else 30, 36 if day.day % 10 == 7 else 20, 0)
            for day in days for unit in (5, 6)]


def test_later_rows_change_nothing(spark, tmp_path, results):
    as_of = dt.date(2025, 5, 1)
    later = [(*r[:5], 60, 60, 9) if r[3] > as_of else r for r in results] + [(1, 1, 9, dt.date(2025, 5, 3), 8000, 60, 60, 9)]
    got = []
    for name, rows in (("all", results), ("changed", later), ("past", [r for r in results if r[3] <= as_of])):
        root = write_warehouse(spark, os.path.join(tmp_path, name), rows)
        got.append(sorted(map(tuple, high_setting_forecast(spark, root, as_of, 10).collect())))
    assert got[0] == got[1] == got[2]
    assert [(r[2], r[3].day) for r in got[0]] == [(unit, day) for unit in (5, 6) for day in range(2, 12)]
    assert all(0 < r[4] < 1 for r in got[0])
    chance = {r[3].day: r[4] for r in got[0]}
    assert chance[7] > 2 * max(c for day, c in chance.items() if day != 7)


def test_chances_without_any_known_row(spark):
    counts = spark.createDataFrame([], "hall_id long, model_name string, unit_no long, digit int, weekday int, n long, seen long")
    rows = spark.createDataFrame([(1, "m", 5, dt.date(2025, 1, 1))], "hall_id long, model_name string, unit_no long, date date")
    add_chance = learn_chances(counts, lambda table, name: checkpointed(table))
    assert [r.chance for r in add_chance(with_day_parts(rows)).collect()] == [0.5]
