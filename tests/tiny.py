"""Build a small warehouse folder from literal rows (all names and figures are made up
for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

RESULT_SCHEMA = ("result_id long, hall_id long, model_id long, unit_no long, date date, game long, bb long, rb long, "
                 "medals long, loaded_at timestamp")

# Odds of a made-up test model, per setting 1..6: BB, RB, any bonus, grape.
TEST_ODDS = [(259.0, 355.2, 149.6, 6.25), (258.0, 332.7, 145.3, 6.20), (257.0, 306.2, 139.7, 6.15),
             (254.0, 268.6, 130.5, 6.07), (247.3, 247.3, 123.7, 6.00), (239.9, 234.9, 117.4, 5.92)]


def spec_json(odds=TEST_ODDS) -> str:
    spec = {str(s + 1): {"BB_RATE": f"1/{bb}", "RB_RATE": f"1/{rb}", "TOTAL_RATE": f"1/{tot}",
                         "GRAPE_RATE": f"1/{gr}", "MACHINE_RATE": "100.0%"}
            for s, (bb, rb, tot, gr) in enumerate(odds)}
    spec["grape_contents"] = {"replay": "1/7.30"}
    return json.dumps(spec)


def write_warehouse(spark, root: str, results: list[tuple], models=None, constants=None, specs=None,
                    area_maps=None, halls=None) -> str:
    """results: (hall_id, model_id, unit_no, date, game, bb, rb, medals)."""
    models = models or [(1, "テストクラウンA"), (2, "テストクラウンB"), (3, "テスト機C")]
    constants = constants if constants is not None else [("テストクラウンA", 239.0, 95.0, 0.411, 0.0661, 0.0372)]
    specs = specs if specs is not None else [("テストクラウンA", spec_json()), ("テストクラウンB", spec_json())]
    halls = halls or [(1, "テストホール", 1)]
    tables = {
        "prefectures": (spark.createDataFrame([(1, "テスト県")], "prefecture_id long, name string")),
        "halls": spark.createDataFrame(halls, "hall_id long, name string, prefecture_id long"),
        "machine_models": spark.createDataFrame(models, "model_id long, name string"),
        "model_aliases": spark.createDataFrame([("Sテスト", "テストクラウンA")], "alias string, model_name string"),
        "payout_constants": spark.createDataFrame(
            constants, "model_name string, bb_pay double, rb_pay double, replay double, cherry_off double, "
                       "cherry_on double"),
        "setting_specs": spark.createDataFrame(specs, "model_name string, spec_json string"),
        "area_maps": spark.createDataFrame(
            area_maps if area_maps is not None else [(1, [("a", 1001, 1002), ("b", 1002, 1004)])],
            T.StructType([T.StructField("hall_id", T.LongType()), T.StructField("rules", T.ArrayType(T.StructType([
                T.StructField("area", T.StringType()), T.StructField("start", T.LongType()),
                T.StructField("end", T.LongType())])))])),
        "unit_results": spark.createDataFrame(
            [(i + 1, *r, dt.datetime(2025, 7, 1)) for i, r in enumerate(results)], RESULT_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
