"""Expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallpanel.session import shared_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1,000 at a time from now on: Spark's default of 10,000 rows suits numbers, not
    texts that can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read from there, which ends its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    A plain reference would be repeated inside every array lambda, and evaluated again for
    each element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def split_words(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_bytes(text: Column) -> Column:
    """Length in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
