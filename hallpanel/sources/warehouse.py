"""The warehouse: a star schema of daily unit results and its dimensions.

Tables live under one root as ``<root>/<name>.parquet``.  Loads append to an
*increments* folder (``<increments>/<name>``), and every read of an appendable table is
the union of the base table and what was appended, so a read-only base snapshot and a
stream of loads compose into one logical table.
"""

from __future__ import annotations

import copy

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One hall can hold a third of all facts.  Facts meet tables of one row per hall on the hall and one
# of this many slots, so that no shuffle sends a whole hall to one task.
HALL_SLOTS = 8

# The tables loads may add rows to.
APPENDABLE = ("unit_results", "machine_models", "halls", "quarantine", "load_log", "unresolved_rows")

RESULTS_SCHEMA = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("hall_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("unit_no", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("game", T.LongType()),
    T.StructField("bb", T.LongType()),
    T.StructField("rb", T.LongType()),
    T.StructField("medals", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SNAPSHOT_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def join_halls(rows: DataFrame, per_hall: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` of (hall_id, unit_no, ...) with a table of one row per hall.

    The hall's row is repeated for each slot and a unit's slot follows from its number.  A
    small ``per_hall`` is broadcast under Spark's own size check."""
    slots = per_hall.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(HALL_SLOTS - 1))))
    slot = F.pmod(F.xxhash64("unit_no"), F.lit(HALL_SLOTS)).cast("int")
    return rows.withColumn("_slot", slot).join(slots, ["hall_id", "_slot"], how).drop("_slot")


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class Warehouse:
    """Named tables of one warehouse root, plus the rows loads appended to it."""

    def __init__(self, spark: SparkSession, root: str, increments: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.increments = increments.rstrip("/") if increments else None
        self._only: DataFrame | None = None

    def of_halls(self, halls: DataFrame) -> Warehouse:
        """This warehouse as if it held only ``halls`` (a table with hall_id): reports over
        the result compute those halls alone."""
        view = copy.copy(self)
        view._only = halls.select("hall_id").distinct()
        return view

    def open_for_loads(self, increments: str) -> Warehouse:
        """This warehouse with a place for appended rows: its own one, else ``increments``."""
        view = copy.copy(self)
        view.increments = self.increments or increments.rstrip("/")
        return view

    def base(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def appended(self, name: str) -> DataFrame | None:
        if not self.increments or name not in APPENDABLE:
            return None
        if name == "load_log":  # kept in the loaded facts themselves
            facts = read_optional(self.spark, f"{self.increments}/unit_results")
            return None if facts is None else facts.drop("result_id", "month")
        return read_optional(self.spark, f"{self.increments}/{name}")

    def table(self, name: str) -> DataFrame:
        if name == "load_log":
            return self.appended(name)
        table = self.base(name)
        extra = self.appended(name)
        if extra is not None:
            table = table.unionByName(extra.select(*table.columns))
        if self._only is not None and name == "unit_results":
            return join_halls(table, self._only, "left_semi").select(*table.columns)
        if self._only is not None and name == "halls":
            return table.join(self._only, "hall_id", "left_semi").select(*table.columns)
        return table

    def results_of_months(self, months: list[str]) -> DataFrame:
        """unit_results of the given months (yyyy-MM).  Loaded rows are partitioned by month, so the folders of
        other months are not read; in the base table the dates let the scan skip row groups."""
        dates = F.lit(False)
        for month in months:
            first = F.to_date(F.lit(f"{month}-01"))
            dates = dates | F.col("date").between(first, F.last_day(first))
        table, extra = self.base("unit_results").filter(dates), self.appended("unit_results")
        if extra is None:
            return table
        return table.unionByName(extra.filter(F.col("month").isin(months)).select(*table.columns))

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if not self.increments:
            raise ValueError("this warehouse has no increments folder to append to")
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.increments}/{name}")

    def next_id(self, name: str, column: str) -> int:
        """The first free id of ``name.column``.  Loads record the highest id they assign in
        a small mark table beside the increments, so only the first load scans the base."""
        mark = read_optional(self.spark, self._mark_path(name, column))
        if mark is not None:
            top = mark.agg(F.max("value")).first()[0]
            if top is not None:
                return int(top) + 1
        top = self.table(name).agg(F.max(column)).first()[0]
        return int(top or 0) + 1

    def record_ids(self, name: str, column: str, assigned: DataFrame) -> None:
        """Remember the highest id in ``assigned`` for the next load."""
        top = assigned.agg(F.max(column).alias("value")).filter(F.col("value").isNotNull())
        top.write.mode("append").parquet(self._mark_path(name, column))

    def _mark_path(self, name: str, column: str) -> str:
        if not self.increments:
            raise ValueError("this warehouse has no increments folder")
        return f"{self.increments}/_id_marks/{name}.{column}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def catalogue(df: DataFrame) -> DataFrame:
    """Broadcast a catalogue table (models, aliases, specs, constants, prefectures).

    These hold one row per machine model or region and do not grow with the panel, so
    shipping them to every task is always cheaper than shuffling the facts.
    """
    return F.broadcast(df)


def model_names(models: DataFrame) -> DataFrame:
    return catalogue(models.select("model_id", F.col("name").alias("model_name")))
