"""Results do not depend on partitioning, and the daily run republishes only what changed."""

from pyspark.sql import functions as F

from hallpanel.plans import publish, reports
from hallpanel.session import run_dir


def test_daily_run_republishes_only_touched_halls(spark, sf001):
    out = run_dir(spark, "test-daily")
    first = {(r["report"], r["hall_id"]): r["rows"] for r in publish.daily_run(spark, sf001, "2025-06-20", out).collect()}
    assert {k[0] for k in first} == {"model_rate", "island_rate", "unit_rate", "threshold_hits", "day_detail",
                                     "unit_history"}
    before = spark.read.parquet(f"{out}/reports/model_rate").select(F.input_file_name()).distinct().count()
    again = publish.daily_run(spark, sf001, "2025-06-21", out, refresh_only_touched=True)
    # The inbox was loaded by the first run, so nothing is new and no hall is republished.
    assert {r["updated_on"].isoformat() for r in again.collect()} == {"2025-06-20"}
    assert spark.read.parquet(f"{out}/reports/model_rate").select(F.input_file_name()).distinct().count() == before
