"""Row layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` before CPU-heavy parsing of long texts, which may arrive in a
    few large splits, or before each row becomes many.  The explicit count keeps adaptive execution from folding rows that are
    few but slow to parse into one task."""
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)
