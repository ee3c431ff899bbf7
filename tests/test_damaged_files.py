"""Damaged snapshot files and pages, and loads that stop half-way.  All contents are made up for the tests."""

import datetime as dt

import pytest

from hallpanel.plans.ingest import load_inbox
from hallpanel.session import run_dir
from hallpanel.sources.snapshots import parse_snapshots
from hallpanel.sources.warehouse import Warehouse

HEADER = "model_name,unit_no,game,medals,BB,RB\n"


def test_damaged_lines_keep_the_rest(spark):
    bodies = [
        HEADER + "A,1\nB,2,10,20,3,4\n",
        HEADER + '"' + "x" * 200_000 + '",1,10,20,3,4\n',
        HEADER + '"' + 'say ""hi"" ' * 20_000 + '",1,10,20,3,4\n',
        HEADER + '"open,1,10,20,3,4\nC,2,10,20,3,4\n',
    ]
    at = dt.datetime(2025, 6, 1)
    files = spark.createDataFrame([(str(i), at, b) for i, b in enumerate(bodies)], "file_name string, arrived_at timestamp, body string")
    rows = {(r.file_name, r.line_no): r for r in parse_snapshots(files).collect()}
    assert len(rows) == 6
    assert rows["0", 2].unit_no == 1 and rows["0", 2].game is None and rows["0", 3].rb == 4
    assert len(rows["1", 2].model_name) == 200_000 and rows["1", 2].game == 10
    assert rows["2", 2].model_name.startswith('say "hi" say') and rows["2", 2].rb == 4
    assert rows["3", 3].model_name == "C"


class Stops(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Stops right after the given number of writes."""

    def __init__(self, *args, writes: int):
        super().__init__(*args)
        self.writes = writes

    def count_down(self):
        self.writes -= 1
        if self.writes == 0:
            raise Stops

    def append(self, *args, **options):
        super().append(*args, **options)
        self.count_down()

    def record_ids(self, *args):
        super().record_ids(*args)
        self.count_down()


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_a_stopped_load_can_be_repeated(spark, sf001, writes):
    root = sf001.replace("sf0.01", "sf0.001")
    whole = Warehouse(spark, root, run_dir(spark, "whole-load"))
    expected = load_inbox(whole).count()
    folder = run_dir(spark, "stopped-load")
    with pytest.raises(Stops):
        load_inbox(StoppingWarehouse(spark, root, folder, writes=writes))
    again = Warehouse(spark, root, folder)
    load_inbox(again)
    log, ids = again.appended("load_log"), again.unit_results.select("result_id")
    assert log.count() == log.select("hall_id", "unit_no", "date").distinct().count() == expected
    assert ids.count() == ids.distinct().count()
    assert again.appended("quarantine").count() == whole.appended("quarantine").count()
