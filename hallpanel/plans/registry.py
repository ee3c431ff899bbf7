"""Every runnable query by name, each a function of (spark, root)."""

from __future__ import annotations
from . import floor, forecast, ingest, publish, reports, settings

QUERIES = {
    "hall_day_rate": reports.hall_day_rate,
    "hall_last_digit_rate": reports.hall_last_digit_rate,
    "weekday_rate": reports.weekday_rate,
    "event_day_lift": reports.event_day_lift,
    "rate_cube": reports.rate_cube_report,
    "model_day_rate": reports.model_day_rate,
    "island_day_rate": reports.island_day_rate,
    "unit_day_rate": reports.unit_day_rate,
    "unit_rate_by_model": reports.unit_rate_by_model,
    "threshold_hits": reports.threshold_hits,
    "day_detail": reports.day_detail,
    "last_digit_rate": reports.last_digit_rate,
    "month_rate": reports.month_rate,
    "unit_date_rate": reports.unit_date_rate,
    "unit_date_rb_rate": reports.unit_date_rb_rate,
    "model_rate_wide": reports.model_rate_wide,
    "wide_rate_reports": reports.wide_rate_reports,
    "report_runs": reports.report_runs,
    "star_extract": reports.star_extract,
    "extract_profile": reports.extract_profile,
    "present_values": reports.present_values,
    "report_window": reports.report_window,
    "event_day_results": reports.event_day_results,
    "enriched_panel": settings.enriched_panel,
    "grape_estimates": settings.grape_estimates,
    "setting_posterior": settings.setting_posterior,
    "smoothed_posterior": settings.smoothed_posterior,
    "high_setting_forecast": forecast.high_setting_forecast,
    "high_setting_units": settings.high_setting_units,
    "model_setting_mix": settings.model_setting_mix,
    "setting_predict": settings.setting_predict,
    "area_pooled_scores": settings.area_pooled_scores,
    "sigma_bands": settings.sigma_bands,
    "binomial_intervals": settings.binomial_intervals,
    "rate_intervals": settings.rate_intervals,
    "bonus_count_distribution": settings.bonus_count_distribution,
    "unit_history": publish.publish_unit_history,
    "seat_pattern_rates": floor.seat_pattern_rates,
    "neighbour_runs": floor.neighbour_runs,
    "new_machine_rates": floor.new_machine_rates,
    "area_pool_ranks": floor.area_pool_ranks,
    "parse_file_names": ingest.parse_file_names,
    "parse_snapshots": ingest.parse_snapshots,
    "canonical_models": ingest.canonical_models,
    "upsert_models": ingest.upsert_models,
    "upsert_halls": ingest.upsert_halls,
    "resolve_hall": ingest.resolve_hall,
    "find_hall": ingest.find_hall,
    "insert_new_results": ingest.insert_new_results,
    "ingest_audit": ingest.ingest_audit,
    "ingest_conflicts": ingest.ingest_conflicts,
    "ingest_snapshots": ingest.ingest_snapshots,
    "refresh_touched_halls": publish.refresh_touched_halls,
    "publish_report": publish.publish_report,
    "append_report_block": publish.append_report_block,
    "publish_rate_reports": publish.publish_rate_reports,
    "daily_run": publish.daily_run,
    "hall_workbook": publish.hall_workbook,
}
