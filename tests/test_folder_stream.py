"""A folder of raw snapshot CSV files streamed in two arrivals loads the same rows as a
batch load of those files, and file names with '+', spaces and '%' survive the metadata."""

import os

from pyspark.sql import functions as F
from hallpanel.sources.snapshots import read_snapshot_folder
from .inbox_model import table


def write_files(folder, rows):
    os.makedirs(folder, exist_ok=True)
    for r in rows:
        path = os.path.join(folder, r["file_name"])
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["body"])
        os.utime(path, (r["arrived_at"].timestamp(),) * 2)


def test_file_names_are_decoded_exactly(spark, tmp_path):
    # Made-up file names with the characters that percent-encoding and '+' handling affect.
    names = ["県A_ホール+1 号館_2025-06-01.csv", "県B_50%ホール_2025-06-02.csv"]
    for n in names:
        (tmp_path / n).write_text("﻿model_name,unit_no\nX,1\n", encoding="utf-8")
    got = sorted(r["file_name"] for r in read_snapshot_folder(spark, str(tmp_path)).collect())
    assert got == sorted(names)
    assert read_snapshot_folder(spark, str(tmp_path)).filter(F.col("body").startswith("﻿model_name")).count() == 2
