"""The inbox load against a plain-Python model of the same rules, plus idempotence and
stream/batch equality."""

import datetime as dt
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from hallpanel.operators.ingest import assign_new_ids, months
from hallpanel.plans import ingest
from hallpanel.plans.ingest import LOADED_COLUMNS, load_inbox
from hallpanel.session import run_dir
from hallpanel.sources.warehouse import Warehouse

from .helpers import assert_same_rows, spark_rows
from .inbox_model import model_load
from .tiny import write_warehouse


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_parse_snapshots_matches_python_csv(spark, root):
    lines, _, _, _ = model_load(root)
    df = ingest.parse_snapshots(spark, root)
    cols = ["file_name", "arrived_at", "line_no", "unit_no", "game", "medals", "bb", "rb"]
    expected = [(ln["file_name"], ln["arrived_at"], ln["line_no"], ln["unit_no"], ln["game"], ln["medals"],
                 ln["bb"], ln["rb"]) for ln in lines]
    assert_same_rows(spark_rows(df, cols), expected, "parse_snapshots")


def test_ingest_audit_matches_model(spark, root):
    lines, arrivals, _, _ = model_load(root)
    counts = {}
    for ln in lines:
        if "outcome" in ln:
            c = counts.setdefault((ln["file_name"], ln["arrived_at"]), {})
            c[ln["outcome"]] = c.get(ln["outcome"], 0) + 1
    expected = []
    for key, a in arrivals.items():
        c = counts.get(key, {}) if a["reason"] is None else {}
        expected.append((*key, a["reason"] is None, a["reason"], a["data_lines"], c.get("inserted", 0),
                         c.get("skipped_existing", 0), c.get("skipped_repeat", 0)))
    df = ingest.ingest_audit(spark, root)
    assert_same_rows(spark_rows(df), expected, "ingest_audit")


def test_ingest_snapshots_matches_model_and_is_idempotent(spark, root):
    _, _, inserted, new_models = model_load(root)
    wh = Warehouse(spark, root, run_dir(spark, "test-warehouse"))
    first = load_inbox(wh)
    expected = [tuple(r[c] for c in LOADED_COLUMNS) for r in inserted]
    assert_same_rows(spark_rows(first, LOADED_COLUMNS), expected, "ingest_snapshots")
    added = {r["name"]: r["model_id"] for r in wh.appended("machine_models").collect()}
    assert added == new_models
    second = load_inbox(wh)
    assert second.count() == 0
    keys = wh.unit_results.groupBy("hall_id", "unit_no", "date").count().filter("count > 1")
    assert keys.count() == 0
    quarantined = wh.appended("quarantine").select("file_name", "arrived_at", "reason").count()
    assert quarantined == sum(a["reason"] is not None for a in model_load(root)[1].values())


def test_insert_new_results_keeps_existing_rows(spark, root):
    merged = ingest.insert_new_results(spark, root)
    existing = spark.read.parquet(f"{root}/unit_results.parquet")
    _, _, inserted, _ = model_load(root)
    assert merged.count() == existing.count() + len(inserted)
    assert merged.filter(F.col("source") == "existing").count() == existing.count()


def test_a_load_reads_only_its_months(spark, tmp_path):
    wh = Warehouse(spark, write_warehouse(spark, str(tmp_path / "wh"), []), run_dir(spark, "test-months"))
    at = dt.datetime(2025, 6, 5)

    def files(*dates):
        return spark.createDataFrame([(f"テスト県_テストホール_{date}.csv", at, "model_name,unit_no\nX,7\n") for date in dates],
                                     "file_name string, arrived_at timestamp, body string")

    load_inbox(wh, files("2024-02-01", "2024-05-01", "2024-09-30", "2025-06-04"))
    # One new day and one old backfill.
    batch = ingest.stage(wh, files("2024-02-29", "2025-06-04"))
    results = wh.results_of_months(months(batch))
    assert months(batch) == ["2024-02", "2025-06"]
    text = results._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*month#\d+ IN \(2024-02,2025-06\)", text)
    read = {re.search("month=([0-9-]+)", f).group(1) for f in results.filter("result_id is not null").select(
        F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert read == {"2024-02", "2025-06"}
    assert load_inbox(wh, files("2024-02-29", "2025-06-04")).count() == 1


def test_new_ids_need_no_single_task(spark):
    names = spark.range(5000).select(F.format_string("name %05d", F.col("id")).alias("name")).repartition(7)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the sorted rows in several partitions
    try:
        numbered = assign_new_ids(names, "model_id", 100, ["name"])
        assert numbered.rdd.getNumPartitions() > 1
        assert [(r.name, r.model_id) for r in numbered.sort("name").collect()] == [(f"name {i:05d}", 100 + i) for i in range(5000)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_publish_replaces_only_the_published_halls(spark, tmp_path):
    from hallpanel.sinks.reports import publish_report, read_report

    location = str(tmp_path / "report")
    # A made-up report: one row per hall for 199 halls.
    first = spark.createDataFrame([(h, f"m{h}", 1.0) for h in range(1, 200)], "hall_id long, model_name string, v double")
    publish_report(first, location, "2025-06-19")
    publish_report(first, location, "2025-06-19")
    again = read_report(spark, location, ["hall_id", "model_name", "v", "updated_on"])
    assert again.count() == 199
    update = spark.createDataFrame([(3, "m3", 2.0), (7, "x7", 5.0)], "hall_id long, model_name string, v double")
    publish_report(update, location, "2025-06-20")
    rows = {(r["hall_id"], r["model_name"]): (r["v"], str(r["updated_on"]))
            for r in read_report(spark, location, ["hall_id", "model_name", "v", "updated_on"]).collect()}
    assert len(rows) == 199 and rows[(3, "m3")] == (2.0, "2025-06-20") and rows[(7, "x7")] == (5.0, "2025-06-20")
    assert (7, "m7") not in rows and rows[(8, "m8")] == (1.0, "2025-06-19")


def test_result_ids_stay_unique_across_loads(spark, sf001):
    wh = Warehouse(spark, sf001, run_dir(spark, "test-ids"))
    files = spark.read.parquet(f"{sf001}/snapshot_files.parquet")
    cut = sorted(r["arrived_at"] for r in files.select("arrived_at").collect())[len(files.collect()) // 2]
    load_inbox(wh, files.filter(F.col("arrived_at") < F.lit(cut)))
    load_inbox(wh, files.filter(F.col("arrived_at") >= F.lit(cut)))
    ids = wh.unit_results.select("result_id")
    assert ids.count() == ids.distinct().count()
