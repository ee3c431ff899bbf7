"""Physical-plan properties: JVM-only inference, pushed filters and pruned scans, and no
fact shuffle keyed by hall alone."""

import contextlib
import io
import re
from itertools import groupby

from hallpanel.plans import reports, settings


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_posterior_runs_without_python(spark, sf001):
    text = plan(settings.setting_posterior(spark, sf001))
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", text)


def test_report_scan_is_pruned_and_filtered(spark, sf001):
    text = plan(reports.model_day_rate(spark, sf001))
    scan = [b for b in text.split("\n\n") if "Scan parquet" in b and "unit_results" in b][0]
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", scan).group(1)
    assert "GreaterThanOrEqual(date,2024-12-31)" in pushed and "LessThanOrEqual(date,2025-06-20)" in pushed
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(f.split(":")[0] for f in read_schema.split(",")) == {"hall_id", "model_id", "date", "game", "medals"}


def fact_reads(df) -> int:
    """How often a finished run of ``df`` read the facts; a reused shuffle reads nothing again."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    return len(re.findall(r"FileScan parquet \[[^\]]*unit_no#", final))


def test_unit_days_with_equal_bands_are_stored_side_by_side(spark, sf001):
    bands = settings.sigma_bands(spark, sf001).filter("setting = 1 and kind = 'bb'").select("expected", "sigma").collect()
    pairs = spark.read.parquet(f"{sf001}/unit_results.parquet").filter("game > 0").select("model_id", "game").distinct()
    runs = sum(1 for _ in groupby(bands))
    assert runs <= pairs.count() and runs < len(bands)


def test_units_are_dealt_out_before_report_runs_multiply_them(spark, sf001):
    text = reports.report_runs(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [hall_id" in text.split("Expand ", 1)[1]
