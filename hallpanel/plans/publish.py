"""Publishing jobs: per-hall report tables, appended day blocks, the daily run and the
analyst workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sinks.reports import append_block, publish_report as publish, read_report, report_index
from ..sources.warehouse import Warehouse
from . import history, reports, settings
from .common import AS_OF, open_for_loads, staged, warehouse
from .ingest import load_inbox, touched_months

REPORT_COLUMNS = ["hall_id", "model_name", "day", "is_total_row", "is_total_col", "medal_rate", "updated_on"]
HISTORY_COLUMNS = ["hall_id", "model_name", "area", "unit_no", "date", "rank_medals", "rank_sum3", "rank_sum7",
                   "rank_game", "sum3", "sum7", "game", "bb", "rb", "medals", "medal_rate", "rb_rate", "total_rate",
                   "grape_rate", "p_high"]
DAY_DETAIL_COLUMNS = ["target_day", "hall_id", "area", "unit_no", "date", "is_total_row", "is_total_col", "game",
                      "medals", "bb", "rb", "medal_rate", "rb_rate", "total_rate"]
BLOCK_DATES = ("2025-06-18", "2025-06-19", "2025-06-20")


def publish_report(spark: SparkSession, root: str, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Publish the model-by-day report per hall (replacing each hall's previous rows,
    stamped with ``as_of``) and return the published table."""
    location = location or run_dir(spark, "model-day-rate")
    publish(reports.model_day_rate(spark, root, as_of), location, as_of)
    return read_report(spark, location, REPORT_COLUMNS)


def append_report_block(spark: SparkSession, root: str, block_dates=BLOCK_DATES,
                        location: str | None = None) -> DataFrame:
    """Append the day-detail rows of each run date as a dated block under one report."""
    location = location or run_dir(spark, "day-detail-blocks")
    for as_of in block_dates:
        append_block(reports.day_detail(spark, root, as_of), location, as_of)
    return read_report(spark, location, ["block_date", *DAY_DETAIL_COLUMNS])


def publish_unit_history(spark: SparkSession, root, as_of=AS_OF, location: str | None = None) -> DataFrame:
    """Publish the unit history per hall, replacing each hall's previous one, and return the
    published table."""
    location = location or run_dir(spark, "unit-history")
    publish(history.unit_history(spark, root, as_of), location, as_of)
    return read_report(spark, location, HISTORY_COLUMNS)


def rate_report_set(spark: SparkSession, root, as_of=AS_OF) -> dict[str, DataFrame]:
    return {
        "model_rate": reports.model_day_rate(spark, root, as_of),
        "island_rate": reports.island_day_rate(spark, root, as_of),
        "unit_rate": reports.unit_day_rate(spark, root, as_of),
        "threshold_hits": reports.threshold_hits(spark, root, as_of),
        "day_detail": reports.day_detail(spark, root, as_of),
    }


def publish_all(built: dict[str, DataFrame], out_root: str, as_of) -> dict[str, str]:
    """Publish each report to ``out_root/<name>``."""
    locations = {}
    for name, df in built.items():
        locations[name] = f"{out_root}/{name}"
        publish(df, locations[name], as_of)
    return locations


def publish_rate_reports(spark: SparkSession, root, as_of=AS_OF, out_root: str | None = None) -> DataFrame:
    """Write the model, area, unit, threshold and day-detail rate reports for the six-month
    window, one location per report, and return rows per report and hall."""
    out_root = out_root or run_dir(spark, "rate-reports")
    locations = publish_all(rate_report_set(spark, root, as_of), out_root, as_of)
    return report_index(spark, locations)


def daily_run(spark: SparkSession, root: str, as_of=AS_OF, out_root: str | None = None,
              increments: str | None = None, refresh_only_touched: bool = False) -> DataFrame:
    """The scheduled run: load the inbox into the warehouse, then publish every hall's
    rate reports and unit history as of ``as_of`` (with ``refresh_only_touched``, only
    the halls that received new rows are recomputed and replaced)."""
    out_root = out_root or run_dir(spark, "daily-run")
    wh = warehouse(spark, root).open_for_loads(increments or f"{out_root}/warehouse")
    inserted = load_inbox(wh)
    return report_index(spark, publish_daily(spark, wh.of_halls(inserted) if refresh_only_touched else wh, as_of,
                                             f"{out_root}/reports"))


def publish_daily(spark: SparkSession, wh: Warehouse, as_of, out_root: str) -> dict[str, str]:
    """Compute and publish the rate reports and the unit history of the halls of ``wh``."""
    return publish_all({**rate_report_set(spark, wh, as_of), "unit_history": history.unit_history(spark, wh, as_of)},
                       out_root, as_of)


def refresh_touched_halls(spark: SparkSession, root, as_of=AS_OF, out_root: str | None = None) -> DataFrame:
    """Load the inbox, recompute and republish the reports of the halls that received new
    rows, and return the hall-months that did, old backfills flagged."""
    wh = open_for_loads(spark, root)
    months = staged(spark, touched_months(load_inbox(wh)), "touched-months")
    publish_daily(spark, wh.of_halls(months), as_of, out_root or run_dir(spark, "refreshed-reports"))
    return months


def hall_workbook(spark: SparkSession, root, as_of=AS_OF, out_root: str | None = None) -> DataFrame:
    """The analyst workbook per hall in one run: rate cube, last-digit and month rates,
    compact unit history, setting predictions, area pools and the rank backtest."""
    out_root = out_root or run_dir(spark, "workbook")
    sheets = {
        "rate_cube": reports.rate_cube_report(spark, root, as_of),
        "last_digit_rate": reports.last_digit_rate(spark, root, as_of),
        "month_rate": reports.month_rate(spark, root, as_of),
        "unit_history": history.unit_history_compact(spark, root, as_of),
        "setting_predict": settings.setting_predict(spark, root, as_of),
        "area_pooled": settings.area_pooled_scores(spark, root, as_of),
        "rank_backtest": history.rank_backtest(spark, root, as_of),
    }
    return report_index(spark, publish_all(sheets, out_root, as_of))
