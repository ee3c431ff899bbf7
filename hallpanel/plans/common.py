"""Shared inputs of the queries: the warehouse, the named panel, specs and areas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.areas import DEFAULT_AREA, assign_area
from ..operators.select import panel, with_model_name
from ..session import run_dir
from ..sources.reference import load_setting_specs, spec_arrays
from ..sources.warehouse import Warehouse

AS_OF = dt.date(2025, 6, 20)


def warehouse(spark: SparkSession, root, increments: str | None = None) -> Warehouse:
    """The warehouse at ``root``; a ``Warehouse`` passed as root is used as it is, so every
    query also runs over a warehouse with appended loads."""
    if isinstance(root, Warehouse):
        return root
    return Warehouse(spark, root, increments)


def open_for_loads(spark: SparkSession, root) -> Warehouse:
    """The warehouse at ``root`` ready to take appended rows.  One without a place for them
    gets a new folder, so its base tables stay as they are."""
    return warehouse(spark, root).open_for_loads(run_dir(spark, "warehouse"))


def staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them back, so that what is
    written from them and what is returned share one computation."""
    folder = run_dir(spark, name)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def named_panel(wh: Warehouse) -> DataFrame:
    """unit_results of known halls and models with ``model_name`` (8 columns)."""
    return panel(wh.unit_results, wh.halls, wh.machine_models)


def results_with_names(wh: Warehouse) -> DataFrame:
    """unit_results with ``model_name`` (inner join on the model catalogue only)."""
    return with_model_name(wh.unit_results, wh.machine_models)


def specs(wh: Warehouse) -> DataFrame:
    return spec_arrays(load_setting_specs(wh.setting_specs, wh.payout_constants))


def with_area(wh: Warehouse, df: DataFrame, default: str = DEFAULT_AREA) -> DataFrame:
    return assign_area(df, wh.area_maps, default).drop("rule_order")
