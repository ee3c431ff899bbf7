"""Inbox queries and the batch load job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ingest as ing
from ..operators.select import with_model_name
from ..session import run_dir
from ..sources.snapshots import parse_file_names as split_names, parse_snapshots as parse_bodies, read_snapshot_folder
from ..sources.warehouse import Warehouse
from .common import open_for_loads, results_with_names, staged, warehouse

LOADED_COLUMNS = ["hall_id", "unit_no", "date", "model_name", "model_id", "game", "bb", "rb", "medals",
                  "file_name", "line_no"]
LOADED_SCHEMA = ("hall_id long, unit_no long, date date, model_name string, model_id long, game long, bb long, "
                 "rb long, medals long, file_name string, line_no long")


def stage(wh: Warehouse, files: DataFrame | None = None) -> ing.Batch:
    return ing.stage_inbox(files if files is not None else wh.snapshot_files, wh.halls, wh.prefectures,
                           wh.model_aliases)


def parse_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Prefecture, hall name and date of each inbox file name, or invalid."""
    return split_names(warehouse(spark, root).snapshot_files)


def parse_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every inbox data line as typed, header-bound columns with its line number."""
    return parse_bodies(warehouse(spark, root).snapshot_files)


def canonical_models(spark: SparkSession, root: str) -> DataFrame:
    """Each model spelling seen in the inbox, its catalogue name and whether it is known."""
    wh = warehouse(spark, root)
    lines = parse_bodies(wh.snapshot_files)
    seen = lines.groupBy("model_name").agg(F.count("*").alias("line_count")).filter(F.col("model_name").isNotNull())
    mapped = ing.canonical_names(seen.withColumn("canonical_name", F.col("model_name")), wh.model_aliases,
                                 "canonical_name")
    known = wh.machine_models.select(F.col("name").alias("canonical_name"), F.lit(True).alias("in_catalogue"))
    return mapped.join(F.broadcast(known), "canonical_name", "left").select(
        "model_name", "canonical_name", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"),
        "line_count")


def model_candidates(batch: ing.Batch) -> DataFrame:
    """Canonical names of lines in files with a valid name and a known hall."""
    return batch.lines.filter((F.col("status") == "ok") & F.col("model_name").isNotNull()).select("model_name")


def upsert_models(spark: SparkSession, root: str) -> DataFrame:
    """Store the inbox's unseen canonical names in the model dimension under new ids, before
    any fact uses them, and return the whole dimension."""
    wh = open_for_loads(spark, root)
    models = staged(spark, ing.upsert_models(wh.machine_models, model_candidates(stage(wh))), "models")
    store_new_models(wh, models)
    return models


def store_new_models(wh: Warehouse, models: DataFrame) -> None:
    wh.append("machine_models", models.filter("is_new").select("model_id", "name"))


def upsert_halls(spark: SparkSession, root: str) -> DataFrame:
    """The hall dimension with unseen (prefecture, hall) pairs of valid file names added."""
    wh = warehouse(spark, root)
    return ing.upsert_halls(wh.halls, wh.prefectures, split_names(wh.snapshot_files))


def resolve_hall(spark: SparkSession, root: str) -> DataFrame:
    """hall_id and status of every inbox file name by exact (prefecture, hall) match."""
    wh = warehouse(spark, root)
    return ing.resolve_hall(split_names(wh.snapshot_files), wh.halls, wh.prefectures).select(
        "file_name", "prefecture", "hall_name", "hall_id", "status")


def find_hall(spark: SparkSession, root: str) -> DataFrame:
    """A suggested hall for every unresolved inbox hall name, by substring search."""
    wh = warehouse(spark, root)
    names = ing.resolve_hall(split_names(wh.snapshot_files), wh.halls, wh.prefectures)
    terms = names.filter(F.col("status").isin("unknown_hall", "unknown_prefecture")) \
        .select(F.col("hall_name").alias("term"))
    return ing.find_hall(terms, wh.halls)


def insert_new_results(spark: SparkSession, root: str) -> DataFrame:
    """Append the inbox's first-seen keys to the warehouse and return all its rows; existing
    rows are not rewritten."""
    wh = open_for_loads(spark, root)
    before = results_with_names(wh)
    return ing.merged_results(before, load_inbox(wh))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival: loaded or rejected with the reason, and its line outcome counts.
    Rejected files go to the quarantine with their reason; nothing is loaded."""
    wh = open_for_loads(spark, root)
    batch = staged_batch(wh, None, run_dir(spark, "inbox-batch"))
    quarantine(wh, batch, wh.snapshot_files, utc_now())
    return ing.ingest_audit(batch, wh.results_of_months(ing.months(batch)))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def quarantine(wh: Warehouse, batch: ing.Batch, files: DataFrame, stamp: dt.datetime) -> None:
    """Keep the rejected files of ``batch`` with their reason; one already kept is not repeated."""
    rejected = batch.arrivals.filter(~F.col("loaded")).join(files.distinct(), ["file_name", "arrived_at"]) \
        .select("file_name", "arrived_at", "reason", "body", F.lit(stamp).cast("timestamp").alias("quarantined_at"))
    known = wh.appended("quarantine")
    if known is not None:
        rejected = rejected.join(known.select("file_name", "arrived_at"), ["file_name", "arrived_at"], "left_anti")
    wh.append("quarantine", rejected)


def ingest_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose stored and inbox figures disagree, and which version counts."""
    wh = warehouse(spark, root)
    return ing.ingest_conflicts(stage(wh), with_model_name(wh.unit_results, wh.machine_models))


def loaded_rows(wh: Warehouse, batch: ing.Batch) -> tuple[DataFrame, DataFrame]:
    """(rows to insert with model ids, the model dimension after the upsert)."""
    models = ing.upsert_models(wh.machine_models, model_candidates(batch))
    ids = models.select(F.col("name").alias("model_name"), "model_id", "is_new")
    rows = ing.new_rows(batch, wh.results_of_months(ing.months(batch))).join(ids, "model_name", "left")
    return rows, models


def staged_batch(wh: Warehouse, files: DataFrame | None, folder: str) -> ing.Batch:
    """Parse and resolve the inbox once and keep the result as tables in ``folder``, so the
    load's several writes read the staged lines instead of parsing the bodies again."""
    batch = stage(wh, files)
    batch.lines.write.parquet(f"{folder}/lines")
    batch.arrivals.write.parquet(f"{folder}/arrivals")
    spark = wh.spark
    return ing.Batch(arrivals=spark.read.parquet(f"{folder}/arrivals"), lines=spark.read.parquet(f"{folder}/lines"))


def load_inbox(wh: Warehouse, files: DataFrame | None = None, loaded_at=None) -> DataFrame:
    """Load the inbox into the warehouse: new models first, then the new result rows
    (partitioned by month) with ``loaded_at``, and rejected files into the quarantine.

    Returns the inserted rows as read back from the written increment, so a second
    load over the same inbox finds every key present and adds nothing.
    """
    spark = wh.spark
    stamp = loaded_at or utc_now()
    folder = run_dir(spark, "inbox-batch")
    batch = staged_batch(wh, files, folder)
    rows, models = loaded_rows(wh, batch)
    rows.write.parquet(f"{folder}/inserted")
    inserted = spark.read.parquet(f"{folder}/inserted")
    store_new_models(wh, models)
    first_id = wh.next_id("unit_results", "result_id")
    inserted.select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("result_id"),
        *LOADED_COLUMNS, F.lit(stamp).cast("timestamp").alias("loaded_at"),
        F.date_format("date", "yyyy-MM").alias("month")).write.parquet(f"{folder}/results")
    results = spark.read.parquet(f"{folder}/results")
    # The ids are taken before any fact has them: a load that stops in between wastes ids but never
    # repeats one.  The facts carry their file and line, so one write stores both rows and log.
    wh.record_ids("unit_results", "result_id", results)
    wh.append("unit_results", results, partition_by=["month"])
    quarantine(wh, batch, files if files is not None else wh.snapshot_files, stamp)
    return inserted.select(*LOADED_COLUMNS)


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Batch-load every inbox file into a writable copy-on-append view of the warehouse
    at ``root`` (base tables untouched, increments under the shared folder) and return
    the inserted rows, one per new (hall, unit, date)."""
    return load_inbox(open_for_loads(spark, root))


def load_snapshot_folder(spark: SparkSession, folder: str, root, increments: str | None = None) -> DataFrame:
    """Batch-load a folder of raw snapshot CSV files (names and arrival times from the file
    metadata) into the warehouse at ``root`` and return the inserted rows."""
    wh = root if isinstance(root, Warehouse) else Warehouse(spark, root, increments or run_dir(spark, "warehouse"))
    return load_inbox(wh, read_snapshot_folder(spark, folder))


def touched_months(rows: DataFrame) -> DataFrame:
    """Hall-months of newly loaded ``rows``; ``backfill`` marks those over a week older than
    the hall's newest new row."""
    months = rows.withColumn("month", F.date_format("date", "yyyy-MM")).groupBy("hall_id", "month").agg(
        F.count("*").alias("new_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    newest = F.max("last_date").over(Window.partitionBy("hall_id"))
    return months.withColumn("backfill", F.col("last_date") < F.date_sub(newest, 7)).select(
        "hall_id", "month", "new_rows", "first_date", "last_date", "backfill")
