"""Report sinks: one table per report, replaced or appended one hall or block at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..session import run_dir
from ..sources.warehouse import read_optional


# Halls are hashed into this many partition folders, so the number of folders stays fixed
# however many halls there are.
HALL_BUCKETS = 64


def hall_bucket(key: str = "hall_id", buckets: int = HALL_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def publish_report(report: DataFrame, location: str, as_of, key: str = "hall_id",
                   buckets: int = HALL_BUCKETS, staging: str | None = None) -> None:
    """Replace the published rows of every hall present in ``report`` and stamp them
    ``updated_on = as_of``; halls absent from it keep their rows and dates.

    Halls are hashed into ``buckets`` partition folders.  Only the folders of halls in the
    report are rewritten (dynamic partition overwrite); the other halls of those folders
    are carried over, merged through a staging table because Spark cannot overwrite a path
    it is reading.  Publishing the same report twice gives the same table."""
    stamped = report.withColumn("updated_on", as_date(as_of)).withColumn("hall_bucket", hall_bucket(key, buckets))
    spark = report.sparkSession
    current = read_optional(spark, location)
    if current is None:
        stamped.write.mode("overwrite").partitionBy("hall_bucket").parquet(location)
        return
    staging = staging or run_dir(spark, "publish-staging")
    stamped.write.parquet(f"{staging}/report")
    stamped = spark.read.schema(stamped.schema).parquet(f"{staging}/report")
    touched = stamped.select("hall_bucket").distinct()
    carried = current.join(touched, "hall_bucket", "left_semi") \
        .join(stamped.select(key).distinct(), key, "left_anti").select(*stamped.columns)
    stamped.unionByName(carried).write.partitionBy("hall_bucket").parquet(f"{staging}/merged")
    merged = spark.read.schema(stamped.schema).parquet(f"{staging}/merged")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("hall_bucket").parquet(location)


def append_block(report: DataFrame, location: str, block_date, partition: str = "block_date") -> None:
    """Append ``report`` as the block dated ``block_date`` under the existing report;
    rerunning one block date replaces that block instead of duplicating it."""
    block = report.withColumn(partition, as_date(block_date))
    block.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(partition).parquet(location)


# Types of the partition columns, which folder names alone cannot carry.
PARTITION_TYPES = {"hall_id": "bigint", "block_date": "date"}


def read_report(spark, location: str, columns: list[str]) -> DataFrame:
    """A published report with its columns in report order (partition columns last on disk)."""
    df = spark.read.parquet(location).drop("hall_bucket")
    return df.select(*[F.col(c).cast(PARTITION_TYPES[c]).alias(c) if c in PARTITION_TYPES else c for c in columns])


def report_index(spark, reports: dict[str, str]) -> DataFrame:
    """Rows and update date per published report and hall, read back from the sinks."""
    parts = []
    for name, location in reports.items():
        df = spark.read.parquet(location).withColumn("hall_id", F.col("hall_id").cast("bigint"))
        parts.append(df.groupBy("hall_id").agg(F.count("*").alias("rows"), F.max("updated_on").alias("updated_on"))
                     .select(F.lit(name).alias("report"), "hall_id", "rows", "updated_on"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
