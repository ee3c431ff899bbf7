"""Stored pages become snapshot files, and their unit-days reach the warehouse once."""

import datetime as dt
import os

import pytest
from hallpanel.sinks.snapshots import write_snapshot_files
from hallpanel.sources.snapshots import read_snapshot_folder

DAY = dt.date(2025, 6, 2)
HALLS = [(1, "A+ ホール_1", 1), (2, "Twice", 1), (3, "Twice", 1), (4, "Nowhere", 99)]


def day_page(hall, rows, date="2025/06/02"):
    """A made-up day page: header, averages, then one row per unit."""
    cells = [["機種名", "台番号", "G数", "差枚", "BB", "RB"], ["平均", "", "1", "1", "1", "1"], *rows]
    html = "".join("<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in row) + "</tr>"
                   for tag, row in zip(["th"] + ["td"] * (len(cells) - 1), cells))
    return f"<title>{date} {hall} データまとめ | x</title><table>{html}</table>"


def unit_list(hall, model, rows):
    """A made-up unit-list page of one model."""
    head = "".join(f"<th>{c}</th>" for c in ["台番号", "累計スタート", "BB回数", "RB回数", "差玉"])
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return (f"<title>{hall} 2025/06/02</title><h2><strong>{model}</strong></h2>"
            f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>")


def test_a_stopped_write_leaves_no_file(spark, tmp_path):
    # A made-up name with a folder that does not exist makes the second file fail.
    bodies = spark.createDataFrame([("a.csv", "1"), ("missing/b.csv", "2")], "file_name string, body string").coalesce(1)
    with pytest.raises(Exception, match="missing"):
        write_snapshot_files(bodies, str(tmp_path / "out"))
    assert not [f for _, _, names in os.walk(tmp_path) for f in names]
    write_snapshot_files(bodies.limit(1), str(tmp_path / "out"))
    assert [r.body for r in read_snapshot_folder(spark, str(tmp_path / "out")).collect()] == ["1"]
