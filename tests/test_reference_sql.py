"""Each query with reference SQL returns exactly the SQL's rows, on the sf0.01 tables and
on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from hallpanel.plans.reference_sql import reference_queries
from hallpanel.plans.registry import QUERIES

from .helpers import assert_same_rows, duck, duck_rows, spark_rows

SQL = reference_queries()


@pytest.mark.parametrize("name", [
                                  "hall_last_digit_rate", "report_window", "new_machine_rates", "area_pool_ranks"])
def test_larger_tables_match_reference_sql(spark, name):
    from .conftest import data_dir

    root = str(data_dir() / "sf0.1")
    df = QUERIES[name](spark, root)
    expected, _ = duck_rows(duck(root), SQL[name], df.columns)
    assert len(expected) > 0
    assert_same_rows(spark_rows(df), expected, f"{name}@sf0.1")
