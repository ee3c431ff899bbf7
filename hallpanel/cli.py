"""Command line: run one query over a warehouse folder and write its result.

    python -m hallpanel.cli list
    python -m hallpanel.cli run model_day_rate --root /data/warehouse --out /data/reports/model_day_rate
    python -m hallpanel.cli run unit_history --root /data/warehouse --out out/history --format csv --show 20
    python -m hallpanel.cli run month_rate --root /data/warehouse --as-of 2025-07-01 --hall 12 --show 20
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.calendar import WINDOW_KINDS
from .plans.registry import QUERIES
from .session import build_session
from .sources.warehouse import Warehouse


def run_query(spark: SparkSession, name: str, root: str, halls: list[int] | None = None, **options) -> DataFrame:
    """The query ``name`` over ``root``, for ``halls`` only when given.  Options that are None
    keep the query's default; one that the query does not have is an error."""
    query = QUERIES[name]
    given = {k: v for k, v in options.items() if v is not None}
    unknown = given.keys() - inspect.signature(query).parameters.keys()
    if unknown:
        raise ValueError(f"{name} has no option {', '.join(sorted(unknown))}")
    wh = Warehouse(spark, root)
    return query(spark, wh.of_halls(wh.halls.filter(F.col("hall_id").isin(halls))) if halls else root, **given)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hallpanel")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--root", required=True, help="warehouse folder holding <table>.parquet")
    run.add_argument("--as-of", help="run date, yyyy-mm-dd")
    run.add_argument("--hall", type=int, action="append", help="hall id; repeat for several (default: all)")
    run.add_argument("--family", help="text that the model name must contain")
    run.add_argument("--window", choices=sorted(WINDOW_KINDS), help="date range of the report")
    run.add_argument("--out", help="where to write the result (omit to only show it)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return
    spark = build_session(f"hallpanel-{args.query}", args.master)
    df = run_query(spark, args.query, args.root, args.hall, as_of=args.as_of, substring=args.family,
                   window=args.window)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
