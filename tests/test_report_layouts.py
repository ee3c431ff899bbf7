"""The wide reports hold exactly the long reports' rates, and runs can be limited to searched halls."""

from hallpanel.plans import reports

TARGET = 1.02


def test_wide_reports_hold_the_long_reports_rates(spark, sf001):
    wide = {(r["hall_id"], r["report"], r["row_kind"], r["area"], r["unit_no"]): r.asDict()
            for r in reports.wide_rate_reports(spark, sf001, target=TARGET).collect()}
    days = [f"day_{i}" for i in range(1, 32)]
    rates, reached = {}, {}
    for name, long in (("area", reports.island_day_rate(spark, sf001)), ("unit", reports.unit_day_rate(spark, sf001))):
        for r in long.collect():
            row = r.asDict()
            kind = "total" if row["is_total_row"] else "row"
            column = "total" if row["is_total_col"] else f"day_{row['day']}"
            rates.setdefault((row["hall_id"], name, kind, row["area"], row.get("unit_no")), {})[column] = row["medal_rate"]
            if name == "unit" and kind == "row":
                hits = reached.setdefault((row["hall_id"], "unit", "hits", None, None), dict.fromkeys([*days, "total"], 0))
                hits[column] += row["medal_rate"] is not None and row["medal_rate"] >= TARGET
    assert rates and wide.keys() == rates.keys() | reached.keys()
    for key, cells in {**rates, **reached}.items():
        assert [wide[key][c] for c in [*days, "total"]] == [cells.get(c) for c in [*days, "total"]], key
        counted = key[1] == "unit" and key[2] != "hits"
        assert wide[key]["hits"] == (sum((cells.get(d) or 0) >= TARGET for d in days) if counted else None), key


def test_a_run_takes_the_lowest_hall_that_a_term_finds(spark, sf001):
    halls = spark.read.parquet(f"{sf001}/halls.parquet").collect()
    term = halls[-1]["name"]
    chosen = min(h["hall_id"] for h in halls if term.lower() in h["name"].lower())
    options = {"as_ofs": ["2025-06-20"], "windows": ["rate_daily"], "model_like": ""}
    one = reports.report_runs(spark, sf001, halls=[term.upper(), "no such hall"], **options)
    everything = reports.report_runs(spark, sf001, **options).filter(f"hall_id = {chosen}")
    assert one.count() > 0
    assert one.exceptAll(everything).count() == everything.exceptAll(one).count() == 0
