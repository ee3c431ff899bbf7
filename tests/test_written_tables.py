"""What the jobs write, read back: stored models, appended facts, quarantined files, published
reports and page snapshots that the inbox load accepts."""

import pytest
from pyspark.sql import functions as F

from hallpanel.cli import run_query
from hallpanel.plans import ingest, publish, reports
from hallpanel.session import run_dir
from hallpanel.sources.warehouse import Warehouse

from .helpers import assert_same_rows, spark_rows
from .inbox_model import model_load


@pytest.fixture
def wh(spark, sf001):
    return Warehouse(spark, sf001, run_dir(spark, "test-written"))


def test_new_models_are_stored_once(spark, wh, sf001):
    new = model_load(sf001)[3]
    ingest.upsert_models(spark, wh)
    assert {r["name"]: r["model_id"] for r in wh.appended("machine_models").collect()} == new
    assert ingest.upsert_models(spark, wh).filter("is_new").count() == 0


def test_only_new_keys_are_appended(spark, wh, sf001):
    inserted = model_load(sf001)[2]
    merged = ingest.insert_new_results(spark, wh)
    stored = wh.appended("unit_results")
    assert stored.count() == len(inserted) == merged.filter("source != 'existing'").count()


def test_audit_quarantines_rejected_files(spark, wh, sf001):
    rejected = {(k[0], a["reason"]) for k, a in model_load(sf001)[1].items() if a["reason"] is not None}
    ingest.ingest_audit(spark, wh)
    ingest.ingest_audit(spark, wh)
    kept = [(r["file_name"], r["reason"]) for r in wh.appended("quarantine").collect()]
    assert set(kept) == rejected and wh.appended("unit_results") is None
    keys = wh.appended("quarantine").groupBy("file_name", "arrived_at").count()
    assert keys.filter("count > 1").count() == 0


def test_refresh_publishes_the_touched_halls_only(spark, wh):
    out = run_dir(spark, "test-refresh")
    months = publish.refresh_touched_halls(spark, wh, out_root=out)
    touched = {r["hall_id"] for r in months.collect()}
    published = spark.read.parquet(f"{out}/model_rate").drop("updated_on", "hall_bucket")
    everything = reports.model_day_rate(spark, wh)
    expected = everything.filter(F.col("hall_id").isin(list(touched)))
    assert_same_rows(spark_rows(published, everything.columns), spark_rows(expected), "refreshed")


def test_a_rerun_block_replaces_its_date(spark, sf001):
    location = run_dir(spark, "test-blocks")
    publish.append_report_block(spark, sf001, ("2025-06-18", "2025-06-19"), location)
    blocks = publish.append_report_block(spark, sf001, ("2025-06-19",), location)
    columns = publish.DAY_DETAIL_COLUMNS
    for date in ("2025-06-18", "2025-06-19"):
        expected = reports.day_detail(spark, sf001, date)
        assert_same_rows(spark_rows(blocks.filter(F.col("block_date") == date), columns),
                         spark_rows(expected, columns), date)


def test_a_report_runs_for_one_hall_date_and_family(spark, sf001):
    full = reports.month_rate(spark, sf001, "2025-05-31", substring="")
    hall = full.select(F.min("hall_id")).first()[0]
    one = run_query(spark, "month_rate", sf001, [hall], as_of="2025-05-31", substring="")
    expected = spark_rows(full.filter(F.col("hall_id") == hall))
    assert expected
    assert_same_rows(spark_rows(one), expected, "one hall")
    with pytest.raises(ValueError, match="no option"):
        run_query(spark, "hall_day_rate", sf001, as_of="2025-05-31")
