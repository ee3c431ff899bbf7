"""Write cleaned rows back out as snapshot CSV files, one per hall and day."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ..sources.warehouse import catalogue

# The canonical snapshot header, in column order.
SNAPSHOT_HEADER = "model_name,unit_no,game,medals,BB,RB"


def _csv_field(c) -> F.Column:
    """A CSV field: quoted (with doubled quotes) when it holds a comma, quote or newline."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[",\\r\\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(text)


def unique_halls(halls: DataFrame, prefectures: DataFrame) -> DataFrame:
    """``hall_name, halls, prefecture, fault`` for every hall name: the prefecture if only one hall has the name, else why
    there is none."""
    named = halls.groupBy(F.col("name").alias("hall_name")).agg(
        F.count("*").alias("halls"), F.min("prefecture_id").alias("prefecture_id"))
    known = catalogue(prefectures.select("prefecture_id", F.col("name").alias("prefecture")))
    single = F.col("halls") == 1
    return named.join(known, "prefecture_id", "left").select(
        "hall_name", "halls", F.when(single, F.col("prefecture")).alias("prefecture"),
        F.when(~single, "ambiguous_hall").when(F.col("prefecture").isNull(), "unknown_prefecture").alias("fault"))


def snapshot_bodies(rows: DataFrame, hall_prefectures: DataFrame) -> DataFrame:
    """One row per (hall_name, date): the inbox file name and its whole CSV body, with a
    byte-order mark, the canonical header and units in ascending order.

    A hall missing from ``hall_prefectures`` gets a name without prefecture, which the inbox
    load rejects and reports as 'bad_name'.

    A hall-day holds one hall's units for one day, so each body is a bounded group.
    Missing figures are written as '-'."""
    def figure(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("-"))

    line = F.concat_ws(",", _csv_field(F.col("model_name")), F.col("unit_no").cast("string"),
                       figure("game"), figure("medals"), figure("bb"), figure("rb"))
    grouped = rows.groupBy("hall_name", "date").agg(
        F.array_sort(F.collect_list(F.struct(F.col("unit_no"), line.alias("line")))).alias("_lines"))
    body = F.concat(F.lit("﻿" + SNAPSHOT_HEADER + "\n"),
                    F.array_join(F.transform("_lines", lambda x: x["line"]), "\n"), F.lit("\n"))
    name = F.concat_ws("_", "prefecture", "hall_name", F.date_format("date", "yyyy-MM-dd"))
    return grouped.join(hall_prefectures, "hall_name", "left").select(
        "hall_name", "date", F.concat(name, F.lit(".csv")).alias("file_name"), body.alias("body"))


class SnapshotFiles(DataSource):
    """Files of given names and texts: ``format("snapshot_files")`` with columns ``file_name, body``."""

    @classmethod
    def name(cls) -> str:
        return "snapshot_files"

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return SnapshotFileWriter(self.options["path"])


@dataclass
class WrittenFiles(WriterCommitMessage):
    """The files of one task, as they are named while the job runs."""

    staged: list[str]


class SnapshotFileWriter(DataSourceWriter):
    """Tasks write into a hidden folder of their run; the files move to their place when all tasks are done.

    A stopped or repeated task therefore never leaves half a file behind.  Files of the same name are replaced."""

    def __init__(self, folder: str):
        self.folder = folder
        self.run = f"_run-{uuid.uuid4().hex}"

    def open(self) -> tuple[fs.FileSystem, str]:
        # Spark writes local paths as file:/a, which is no complete address.
        return fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.folder))

    def write(self, rows: Iterator[Row]) -> WrittenFiles:
        files, folder = self.open()
        own = f"{folder}/{self.run}/{uuid.uuid4().hex}"
        files.create_dir(own)
        staged = []
        for row in rows:
            staged.append(f"{own}/{row.file_name}")
            with files.open_output_stream(staged[-1]) as out:
                out.write(row.body.encode())
        return WrittenFiles(staged)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, folder = self.open()
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda path: files.move(path, f"{folder}/{path.rsplit('/', 1)[1]}"),
                          [path for message in messages if message for path in message.staged]))
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        files, folder = self.open()
        if files.get_file_info(f"{folder}/{self.run}").type == fs.FileType.Directory:
            files.delete_dir(f"{folder}/{self.run}")


def write_snapshot_files(bodies: DataFrame, out_dir: str) -> None:
    """Write each body as one file ``out_dir/<file_name>``."""
    bodies.sparkSession.dataSource.register(SnapshotFiles)
    bodies.select("file_name", "body").write.format("snapshot_files").mode("append").save(out_dir)
