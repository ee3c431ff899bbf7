"""The long-to-wide reshaping keeps a fixed schema, interleaves metrics and can list keys
newest first."""

from hallpanel.operators.wide import stack_reports, to_wide


def test_to_wide_interleaves_metrics_in_fixed_order(spark):
    # Made-up long report: two models, two months and a total column per model.
    long = spark.createDataFrame(
        [(1, "A", "2025-05", False, 1.0, 10), (1, "A", "2025-06", False, 2.0, 20), (1, "A", None, True, 1.5, 30),
         (1, "B", "2025-06", False, 3.0, 40), (1, "B", None, True, 3.0, 40)],
        "hall_id long, model_name string, month string, is_total_col boolean, medal_rate double, game long")
    wide = to_wide(long, ["hall_id", "model_name"], "month", ["2025-04", "2025-05", "2025-06"],
                   ["medal_rate", "game"], reverse=True)
    assert wide.columns == ["hall_id", "model_name", "2025-06_medal_rate", "2025-06_game", "2025-05_medal_rate",
                            "2025-05_game", "2025-04_medal_rate", "2025-04_game", "total_medal_rate", "total_game"]
    rows = {r["model_name"]: r for r in wide.collect()}
    assert rows["A"]["2025-05_game"] == 10 and rows["A"]["total_medal_rate"] == 1.5
    assert rows["B"]["2025-05_medal_rate"] is None and rows["B"]["2025-04_game"] is None


def test_stack_reports_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "hall_id long, area string")
    b = spark.createDataFrame([(2, 5)], "hall_id long, day int")
    out = stack_reports(a, b)
    assert out.columns == ["hall_id", "area", "day"] and out.count() == 2
