"""Rate reports: ratio-of-sums cubes over the panel with totals, and their variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import WINDOW_KINDS, as_date, window_bounds
from ..functions.layout import spread
from ..functions.numeric import games_per, medal_rate
from ..operators.cube import rate_cube, with_rates
from ..operators.select import FAMILY, event_days, family, in_window, keep_active, search_halls, select_results, star_join
from ..operators.wide import stack_reports, to_wide
from ..sources.warehouse import join_halls
from .common import AS_OF, named_panel, results_with_names, warehouse, with_area

CUBE_COLUMNS = ["game", "medals", "bb", "rb", "medal_rate", "rb_rate", "total_rate"]


def family_window(spark: SparkSession, root: str, kind: str, as_of=AS_OF, substring: str = FAMILY):
    """(warehouse, rows of the models whose name contains ``substring`` in window ``kind``).

    Halls are checked by ``of_known_halls`` after aggregating, when few rows are left."""
    wh = warehouse(spark, root)
    return wh, in_window(family(results_with_names(wh), substring), kind, as_of)


def of_known_halls(wh, aggregated: DataFrame) -> DataFrame:
    """Aggregated rows whose hall is in the hall dimension.  Spark moves this below the
    aggregate when the dimension is small enough to broadcast."""
    return aggregated.join(wh.halls.select("hall_id"), "hall_id", "left_semi")


def _medal_cube(wh, df: DataFrame, rows: list[str], column: str, margins: bool = True) -> DataFrame:
    cube = of_known_halls(wh, rate_cube(df, rows, column, margins, measures=("game", "medals")))
    return cube.withColumn("medal_rate", medal_rate("medals", "game"))


def rate_cube_report(spark: SparkSession, root: str, as_of=AS_OF, margins: bool = True, window: str = "rate_daily",
                     substring: str = FAMILY) -> DataFrame:
    """Sums and rates per hall, family model and day of month with row, column and
    grand totals, over the six-month window ending ``as_of``."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    cube = rate_cube(rows.withColumn("day", F.dayofmonth("date")), ["model_name"], "day", margins)
    return with_rates(of_known_halls(wh, cube)).select(
        "hall_id", "model_name", "day", "is_total_row", "is_total_col", *CUBE_COLUMNS)


def model_day_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "rate_daily",
                   substring: str = FAMILY) -> DataFrame:
    """Which family models pay best on which days of the month (medal rate, with totals)."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    cube = _medal_cube(wh, rows.withColumn("day", F.dayofmonth("date")), ["model_name"], "day")
    return cube.select("hall_id", "model_name", "day", "is_total_row", "is_total_col", "medal_rate")


def island_day_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "rate_daily",
                    substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall, area and day of month with totals."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = with_area(wh, rows).withColumn("day", F.dayofmonth("date"))
    return _medal_cube(wh, rows, ["area"], "day").select(
        "hall_id", "area", "day", "is_total_row", "is_total_col", "medal_rate")


def unit_day_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "rate_daily",
                  substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall, (area, unit) and day of month with totals."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = with_area(wh, rows).withColumn("day", F.dayofmonth("date"))
    return _medal_cube(wh, rows, ["area", "unit_no"], "day").select(
        "hall_id", "area", "unit_no", "day", "is_total_row", "is_total_col", "medal_rate")


def unit_rate_by_model(spark: SparkSession, root: str, as_of=AS_OF, window: str = "notebook_rate",
                       substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall, (model, unit) and day of month with totals over the window from
    the first day of the month six months back to ``as_of``."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = rows.withColumn("day", F.dayofmonth("date"))
    return _medal_cube(wh, rows, ["model_name", "unit_no"], "day").select(
        "hall_id", "model_name", "unit_no", "day", "is_total_row", "is_total_col", "medal_rate")


def threshold_hits(spark: SparkSession, root: str, as_of=AS_OF, target: float = 1.05, window: str = "rate_daily",
                   substring: str = FAMILY) -> DataFrame:
    """Cells of the unit rate report at or above ``target``, counted per unit row
    (total column excluded) and per day column (total row excluded)."""
    report = unit_day_rate(spark, root, as_of, window, substring)
    hit = F.col("medal_rate") >= F.lit(target)
    unit, day = ["hall_id", "is_total_row", "area", "unit_no"], ["hall_id", "is_total_col", "day"]
    counted = report.groupingSets([unit, day], *unit, *day[1:]).agg(
        (F.grouping("day") == 1).alias("_of_unit"),
        F.count_if(hit & ~F.col("is_total_col")).alias("_in_row"), F.count_if(hit & ~F.col("is_total_row")).alias("_in_column"))
    return counted.select("hall_id", F.when(F.col("_of_unit"), "unit").otherwise("day").alias("kind"), "area", "unit_no",
                          "day", F.when(F.col("_of_unit"), F.col("_in_row")).otherwise(F.col("_in_column")).alias("hits"))


def day_detail(spark: SparkSession, root: str, as_of=AS_OF, d: int = 9, window: str = "rate_daily",
               substring: str = FAMILY) -> DataFrame:
    """All seven metrics per hall, area, unit and date for days d, 10+d and 20+d."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    targets = [d, 10 + d, 20 + d]
    rows = with_area(wh, event_days(rows, days=targets)).withColumn("target_day", F.dayofmonth("date"))
    cube = of_known_halls(wh, _day_cube(rows))
    return with_rates(cube).select("target_day", "hall_id", "area", "unit_no", "date",
                                   "is_total_row", "is_total_col", *CUBE_COLUMNS)


def _day_cube(rows: DataFrame) -> DataFrame:
    """The (area, unit) x date cube with totals, computed once for all three target
    days: target_day leads every grouping set next to the hall."""
    keys = ["target_day", "hall_id", "area", "unit_no", "date"]
    sets = [keys, ["target_day", "hall_id", "area", "unit_no"], ["target_day", "hall_id", "date"],
            ["target_day", "hall_id"]]
    return rows.groupingSets(sets, *keys).agg(
        *[F.sum(m).alias(m) for m in ("game", "medals", "bb", "rb")],
        F.grouping("area").cast("boolean").alias("is_total_row"),
        F.grouping("date").cast("boolean").alias("is_total_col"))


def last_digit_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "notebook_rate",
                    substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall and family model by last digit of the day, with totals."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = rows.withColumn("last_digit", (F.dayofmonth("date") % 10).cast("string"))
    return _medal_cube(wh, rows, ["model_name"], "last_digit").select(
        "hall_id", "model_name", "last_digit", "is_total_row", "is_total_col", "medal_rate")


def month_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "month_report",
               substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall and family model by calendar month, with totals."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = rows.withColumn("month", F.date_format("date", "yyyy-MM"))
    return _medal_cube(wh, rows, ["model_name"], "month").select(
        "hall_id", "model_name", "month", "is_total_row", "is_total_col", "medal_rate")


def _unit_grid(spark: SparkSession, root: str, as_of, window: str, substring: str) -> DataFrame:
    wh, rows = family_window(spark, root, window, as_of, substring)
    active = keep_active(rows, nth=2)
    return of_known_halls(wh, rate_cube(active, ["model_name", "unit_no"], "date", True,
                                        measures=("game", "medals", "rb")))


def unit_date_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "unit_grid",
                   substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall, model, unit and date for last and this month, active units."""
    cube = _unit_grid(spark, root, as_of, window, substring).withColumn("medal_rate", medal_rate("medals", "game"))
    return cube.select("hall_id", "model_name", "unit_no", "date", "is_total_row", "is_total_col", "medal_rate")


def unit_date_rb_rate(spark: SparkSession, root: str, as_of=AS_OF, window: str = "unit_grid",
                      substring: str = FAMILY) -> DataFrame:
    """Games per regular bonus on the same grid as ``unit_date_rate``."""
    cube = _unit_grid(spark, root, as_of, window, substring).withColumn("rb_rate", games_per("game", "rb"))
    return cube.select("hall_id", "model_name", "unit_no", "date", "is_total_row", "is_total_col", "rb_rate")


def model_rate_wide(spark: SparkSession, root: str, as_of=AS_OF, window: str = "rate_daily",
                    substring: str = FAMILY) -> DataFrame:
    """The model-by-day report pivoted: one row per hall and model (plus the hall's total
    row), columns day_1..day_31 and total.  The pivot values are fixed, so the schema
    never depends on the data."""
    long = model_day_rate(spark, root, as_of, window, substring).withColumn("day", F.concat(F.lit("day_"), F.col("day")))
    days = [f"day_{i}" for i in range(1, 32)]
    wide = to_wide(long, ["hall_id", "model_name", "is_total_row"], "day", days, ["medal_rate"])
    return wide.select("hall_id", "model_name", "is_total_row",
                       *[F.col(n).cast("double").alias(n) for n in sorted(days, key=lambda d: int(d[4:]))],
                       F.col("total").cast("double").alias("total"))


def _stacked_cubes(rows: DataFrame, keys: list[str], reports: dict[str, list[str]]) -> DataFrame:
    """The day-of-month cubes of several reports from one aggregate.

    ``reports`` maps each report to its label columns.  Totals over all labels are the same in every
    report: they are summed once and repeated for each."""
    labels = list(dict.fromkeys(c for columns in reports.values() for c in columns))
    sets = [[*keys, *columns, *day] for columns in [*reports.values(), []] for day in (["day"], [])]

    def grouped_by(columns):
        return reduce(lambda a, b: a & b, [F.grouping(c) == (0 if c in columns else 1) for c in labels])

    report = F.when(grouped_by([]), F.array(*[F.lit(name) for name in reports]))
    for name, columns in reports.items():
        report = report.when(grouped_by(columns), F.array(F.lit(name)))
    cube = rows.groupingSets(sets, *keys, *labels, "day").agg(
        F.sum("game").alias("game"), F.sum("medals").alias("medals"), report.alias("report"),
        grouped_by([]).alias("is_total_row"), F.grouping("day").cast("boolean").alias("is_total_col"))
    return cube.withColumn("report", F.explode("report")).withColumn("medal_rate", medal_rate("medals", "game"))


def wide_rate_reports(spark: SparkSession, root: str, as_of=AS_OF, target: float = 1.05, window: str = "rate_daily",
                      substring: str = FAMILY) -> DataFrame:
    """The area and unit rate reports with a column per day of month and a total, and for units
    how often the rate reached ``target``, per row and (row_kind 'hits') per column."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = with_area(wh, rows).withColumn("day", F.dayofmonth("date"))
    cells = of_known_halls(wh, _stacked_cubes(rows, ["hall_id"], {"area": ["area"], "unit": ["area", "unit_no"]}))
    cells = cells.withColumns({"row_kind": F.when(F.col("is_total_row"), "total").otherwise("row"),
                               "day": F.concat(F.lit("day_"), F.col("day"))})
    days = [f"day_{i}" for i in range(1, 32)]
    keys = ["hall_id", "report", "row_kind", "area", "unit_no"]
    of_units = F.col("report") == "unit"
    reached = F.size(F.filter(F.array(*days), lambda rate: rate >= target)).cast("long")
    wide = to_wide(cells, keys, "day", days, ["medal_rate"]).withColumn("hits", F.when(of_units, reached))
    per_column = wide.filter(of_units & (F.col("row_kind") == "row")).groupBy("hall_id", "report").agg(
        *[F.count_if(F.col(c) >= target).cast("double").alias(c) for c in [*days, "total"]])
    return stack_reports(wide, per_column.withColumn("row_kind", F.lit("hits"))).select(*keys, *days, "total", "hits")


def report_runs(spark: SparkSession, root: str, as_ofs=("2025-01-15", "2025-06-20"),
                windows=("rate_daily", "rate_standalone", "history"), halls=(), model_like: str = FAMILY) -> DataFrame:
    """The model, area and unit rate reports for every run date and window in one run.

    ``halls`` are search terms, each choosing one hall; none means all halls.  The facts are read
    once: rows that fall into the same runs are added up before each run gets its share.  The units are dealt out evenly
    first, because their rows multiply in the same task."""
    wh = warehouse(spark, root)
    rows = select_results(results_with_names(wh), model_like=model_like)
    if halls:
        rows = join_halls(rows, search_halls(wh.halls, halls), "left_semi")
    runs = [(F.col("date").between(*window_bounds(kind, as_of)),
             F.struct(as_date(as_of).alias("as_of"), F.lit(kind).alias("window_kind")))
            for as_of in as_ofs for kind in windows]
    rows = rows.filter(reduce(lambda a, b: a | b, [inside for inside, _ in runs]))
    held = F.array_compact(F.array(*[F.when(inside, run) for inside, run in runs]))
    summed = spread(rows, "hall_id", "unit_no").groupBy("hall_id", "model_name", "unit_no", F.dayofmonth("date").alias("day"), held.alias("_runs")).agg(
        F.sum("game").alias("game"), F.sum("medals").alias("medals"))
    per_run = with_area(wh, summed).withColumn("_run", F.explode("_runs")).select("*", "_run.*")
    cubes = _stacked_cubes(per_run, ["as_of", "window_kind", "hall_id"],
                           {"model": ["model_name"], "area": ["area"], "unit": ["area", "unit_no"]})
    return of_known_halls(wh, cubes).select(
        "as_of", "window_kind", "report", "hall_id", "model_name", "area", "unit_no", "day", "is_total_row",
        "is_total_col", "game", "medals", "medal_rate")


def hall_day_rate(spark: SparkSession, root: str) -> DataFrame:
    """Medal rate per hall and date over all models, with the date's rank in its hall."""
    rows = warehouse(spark, root).unit_results
    daily = rows.groupBy("hall_id", "date").agg(
        F.count("*").alias("units"), F.sum("game").alias("game"), F.sum("medals").alias("medals"))
    daily = daily.withColumn("medal_rate", medal_rate("medals", "game"))
    w = Window.partitionBy("hall_id").orderBy(F.col("medal_rate").desc_nulls_last())
    rank = F.when(F.col("medal_rate").isNull(), F.lit(None)).otherwise(F.rank().over(w)).cast("int")
    return daily.withColumn("day_rank", rank).select(
        "hall_id", "date", "units", "game", "medals", "medal_rate", "day_rank")


def hall_last_digit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Medal rate per hall and last digit of the day of month; flags the best digit."""
    rows = warehouse(spark, root).unit_results.withColumn("last_digit", (F.dayofmonth("date") % 10).cast("int"))
    agg = rows.groupBy("hall_id", "last_digit").agg(
        F.countDistinct("date").alias("days"), F.sum("game").alias("game"), F.sum("medals").alias("medals"))
    agg = agg.withColumn("medal_rate", medal_rate("medals", "game"))
    w = Window.partitionBy("hall_id").orderBy(F.col("medal_rate").desc_nulls_last(), F.col("last_digit"))
    best = (F.row_number().over(w) == 1) & F.col("medal_rate").isNotNull()
    return agg.withColumn("is_best", best).select(
        "hall_id", "last_digit", "days", "game", "medals", "medal_rate", "is_best")


def weekday_rate(spark: SparkSession, root: str, substring: str = FAMILY) -> DataFrame:
    """Medal rate per hall, family model and weekday, with all-family weekday totals."""
    wh = warehouse(spark, root)
    rows = family(results_with_names(wh), substring) \
        .withColumn("weekday", F.weekday("date"))
    keys = ["hall_id", "model_name", "weekday"]
    agg = rows.groupingSets([keys, ["hall_id", "weekday"]], *keys).agg(
        F.sum("game").alias("game"), F.sum("medals").alias("medals"),
        F.grouping("model_name").cast("boolean").alias("is_total"))
    return agg.withColumn("medal_rate", medal_rate("medals", "game")).select(
        "hall_id", "model_name", "weekday", "is_total", "game", "medals", "medal_rate")


def event_day_lift(spark: SparkSession, root: str, digits=(1, 5)) -> DataFrame:
    """Medal rate on event days (day of month ending in ``digits``) against other days,
    per hall and model."""
    wh = warehouse(spark, root)
    rows = results_with_names(wh) \
        .withColumn("_event", (F.dayofmonth("date") % 10).isin(*[int(x) for x in digits]))

    def part(flag: bool, prefix: str):
        cond = F.col("_event") if flag else ~F.col("_event")
        return [F.countDistinct(F.when(cond, F.col("date"))).alias(f"{prefix}_days"),
                F.sum(F.when(cond, F.col("game"))).alias(f"_{prefix}_game"),
                F.sum(F.when(cond, F.col("medals"))).alias(f"_{prefix}_medals")]

    agg = rows.groupBy("hall_id", "model_name").agg(*part(True, "event"), *part(False, "other"))
    agg = agg.withColumns({
        "event_rate": medal_rate("_event_medals", "_event_game"),
        "other_rate": medal_rate("_other_medals", "_other_game"),
    })
    return agg.withColumn("lift", F.col("event_rate") - F.col("other_rate")).select(
        "hall_id", "model_name", "event_days", "other_days", "event_rate", "other_rate", "lift")


def star_extract(spark: SparkSession, root: str, start="2024-12-31", end="2025-06-20",
                 model_like: str = FAMILY, hall_id=None, limit: int | None = None) -> DataFrame:
    """The warehouse query: results with hall and model names for a date range and model
    substring (ASCII case ignored), ordered by hall, newest date, then unit.  ``limit``
    keeps the first rows of that order, for previews."""
    wh = warehouse(spark, root)
    rows = select_results(wh.unit_results, hall_id=hall_id, start=start, end=end)
    named = select_results(star_join(rows, wh.halls, wh.machine_models), model_like=model_like)
    ordered = named.select("hall_id", "hall_name", "model_name", "unit_no", "date", "game", "bb", "rb", "medals") \
        .orderBy("hall_id", F.col("date").desc(), "unit_no")
    return ordered if limit is None else ordered.limit(limit)


def extract_profile(spark: SparkSession, root: str, start="2024-12-31", end="2025-06-20") -> DataFrame:
    """Row count, first and last date and distinct days of the extract, per hall."""
    rows = star_extract(spark, root, start, end)
    return rows.groupBy("hall_id").agg(
        F.count("*").alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.countDistinct("date").alias("days"))


def present_values(spark: SparkSession, root: str, as_of=AS_OF, window: str = "rate_daily",
                   substring: str = FAMILY) -> DataFrame:
    """Models and areas present in each hall's six-month report window."""
    wh, rows = family_window(spark, root, window, as_of, substring)
    rows = with_area(wh, rows)
    kinds = F.explode(F.create_map(F.lit("model"), "model_name", F.lit("area"), "area")).alias("kind", "value")
    return of_known_halls(wh, rows.select("hall_id", "model_name", "area").distinct().select("hall_id", kinds).distinct())


def report_window(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Inclusive date range of each report kind for ``as_of``, with the rows inside it.

    One pass over the facts: each kind's count is a conditional count."""
    rows = warehouse(spark, root).unit_results
    counts = rows.agg(*[F.count_if(F.col("date").between(*window_bounds(k, as_of))).alias(k) for k in WINDOW_KINDS])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), window_bounds(k, as_of)[0].alias("start"),
                 window_bounds(k, as_of)[1].alias("end"), F.col(k).alias("rows")) for k in WINDOW_KINDS]))
    return counts.select(stacked.alias("w")).select("w.kind", "w.start", "w.end", "w.rows")


def event_day_results(spark: SparkSession, root: str, digits=(1, 5), days=None) -> DataFrame:
    """Result rows on event days, with model name and day of month."""
    wh = warehouse(spark, root)
    rows = event_days(named_panel(wh), digits=digits, days=days)
    return rows.select("hall_id", "model_name", "unit_no", "date", F.dayofmonth("date").alias("day"),
                       "game", "bb", "rb", "medals")
