"""Unit-list rows, page reconciliation, touched hall-months and the model upsert against
plain-Python versions."""

import datetime as dt
import re

import pytest

from hallpanel.plans import ingest, publish

from .helpers import assert_same_rows, spark_rows
from .inbox_model import model_load, table


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def strip(html):
    return re.sub(r"<[^>]*>", "", html).strip()


def test_refresh_touched_halls_match_model(spark, root):
    _, _, inserted, _ = model_load(root)
    months = {}
    for r in inserted:
        key = (r["hall_id"], r["date"].strftime("%Y-%m"))
        months.setdefault(key, []).append(r["date"])
    newest = {}
    for (hall, _), dates in months.items():
        newest[hall] = max(newest.get(hall, dt.date.min), max(dates))
    expected = [(h, m, len(d), min(d), max(d), max(d) < newest[h] - dt.timedelta(days=7))
                for (h, m), d in months.items()]
    df = publish.refresh_touched_halls(spark, root)
    assert_same_rows(spark_rows(df), expected, "refresh_touched_halls")


def test_upsert_models_is_stable(spark, root):
    _, _, _, new_models = model_load(root)
    df = ingest.upsert_models(spark, root)
    rows = {r["name"]: (r["model_id"], r["is_new"]) for r in df.collect()}
    existing = {m["name"]: m["model_id"] for m in table(root, "machine_models")}
    assert all(rows[n] == (i, False) for n, i in existing.items())
    assert {n: i for n, (i, new) in rows.items() if new} == new_models
    assert len({i for i, _ in rows.values()}) == len(rows)
