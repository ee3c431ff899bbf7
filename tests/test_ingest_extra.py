"""Hall search, canonical names and conflicts against plain-Python versions."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hallpanel.operators.ingest import _grams, find_hall, rarest_grams
from hallpanel.plans import ingest

from .helpers import assert_same_rows, spark_rows
from .inbox_model import model_load, table


def fold(s):
    return s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_find_hall_matches_brute_force(spark):
    # Made-up hall names and search terms, including ASCII case differences, a term longer
    # than the hall name, a one-character term and a term with no hit.
    halls = [(1, "GRAND Orbit 青葉"), (2, "グランド青葉2"), (3, "Venus 桜台"), (4, "青葉"), (5, "ｇｒａｎｄ")]
    terms = ["grand orbit", "青葉", "Venus 桜台 本店", "葉", "存在しない", "GRAND"]
    got = find_hall(spark.createDataFrame([(t,) for t in terms], "term string"),
                    spark.createDataFrame([(h, n, 1) for h, n in halls], "hall_id long, name string, prefecture_id long"))
    expected = []
    for t in terms:
        hits = [(h, n) for h, n in halls if fold(t) in fold(n) or fold(n) in fold(t)]
        best = min(hits) if hits else (None, None)
        expected.append((t, best[0], best[1], len(hits)))
    assert_same_rows(spark_rows(got, ["term", "hall_id", "hall_name", "hits"]), expected, "find_hall")


def test_names_that_begin_alike_are_few_candidates(spark):
    # Made-up names that share their beginning.
    halls = spark.range(10_000).select(F.col("id").alias("hall_id"), F.format_string("スロット館 %04d", "id").alias("name"))
    terms = spark.createDataFrame([("スロット館 0417",), ("スロット館 無い",)], "term string")
    index = halls.select(F.explode(_grams(F.col("name"))).alias("_g"))
    chosen = rarest_grams(terms.withColumnRenamed("term", "_t"), index)
    assert chosen.count() == 2 and chosen.join(index, "_g").count() < 400
    assert sorted(map(tuple, find_hall(terms, halls).collect())) == [
        ("スロット館 0417", 417, "スロット館 0417", 1), ("スロット館 無い", None, None, 0)]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_canonical_models_match_model(spark, root):
    aliases = {a["alias"]: a["model_name"] for a in table(root, "model_aliases")}
    catalogue = {m["name"] for m in table(root, "machine_models")}
    df = ingest.canonical_models(spark, root)
    for r in df.collect():
        assert r["canonical_name"] == aliases.get(r["model_name"], r["model_name"])
        assert r["in_catalogue"] == (r["canonical_name"] in catalogue)
    parsed = ingest.parse_snapshots(spark, root)
    assert df.agg({"line_count": "sum"}).first()[0] == parsed.filter("model_name IS NOT NULL").count()


def test_ingest_conflicts_match_model(spark, root):
    lines, arrivals, _, _ = model_load(root)
    models = {m["model_id"]: m["name"] for m in table(root, "machine_models")}
    stored = {(r["hall_id"], r["unit_no"], r["date"]): (models.get(r["model_id"]), r["game"], r["bb"], r["rb"],
                                                          r["medals"]) for r in table(root, "unit_results")}
    by_key = {}
    for ln in sorted(lines, key=lambda r: (r["arrived_at"], r["file_name"], r["line_no"])):
        a = arrivals[(ln["file_name"], ln["arrived_at"])]
        if a["reason"] is None:
            by_key.setdefault((a["hall_id"], ln["unit_no"], a["date"]), []).append(ln)
    expected = []
    for key, group in by_key.items():
        tuples = {(ln["model_name"], ln["game"], ln["bb"], ln["rb"], ln["medals"]) for ln in group}
        if key in stored:
            tuples.add(stored[key])
            kept = ("existing", stored[key][1], stored[key][4])
        else:
            kept = (group[0]["file_name"], group[0]["game"], group[0]["medals"])
        if len(tuples) >= 2:
            expected.append((*key, len(tuples), len(group), *kept))
    df = ingest.ingest_conflicts(spark, root)
    assert_same_rows(spark_rows(df), expected, "ingest_conflicts")
