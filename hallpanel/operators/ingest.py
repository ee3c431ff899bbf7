"""Loading inbox snapshots into the warehouse: resolution, deduplication and audits.

A file loads or fails as a whole.  Its name must parse and name a known hall in a
known prefecture, and every data line's unit number must parse.  Lines of loading files
form the *batch*; a key (hall_id, unit_no, date) already in the warehouse, or taken by
an earlier line in (arrived_at, file_name, line_no) order, is skipped: the first write
wins.  Existing rows are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_lower
from ..session import checkpointed
from ..sources.snapshots import parse_file_names, parse_snapshots
from ..sources.warehouse import catalogue

KEY = ["hall_id", "unit_no", "date"]
ARRIVAL = ["file_name", "arrived_at"]
LINE_ORDER = ["arrived_at", "file_name", "line_no"]
# Reasons a file is rejected, in the order they are tested.
REASONS = ("bad_name", "unknown_prefecture", "unknown_hall", "bad_unit_no")
TUPLE = ["model_name", "game", "bb", "rb", "medals"]


def resolve_hall(names: DataFrame, halls: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Exact, binary (prefecture, hall name) -> hall_id with a status per file name."""
    pref = catalogue(prefectures.select("prefecture_id", F.col("name").alias("prefecture")))
    hall = halls.select("hall_id", F.col("name").alias("hall_name"), "prefecture_id")
    joined = names.join(pref, "prefecture", "left").join(hall, ["hall_name", "prefecture_id"], "left")
    status = F.when(~F.col("valid"), "bad_name").when(F.col("prefecture_id").isNull(), "unknown_prefecture") \
        .when(F.col("hall_id").isNull(), "unknown_hall").otherwise("ok")
    return joined.select("file_name", "prefecture", "hall_name", "date", "valid",
                         F.when(F.col("valid"), F.col("hall_id")).alias("hall_id"), status.alias("status"))


def canonical_names(df: DataFrame, aliases: DataFrame, column: str = "model_name") -> DataFrame:
    """Replace whole-value alias spellings by their catalogue name (exact match)."""
    a = catalogue(aliases.select(F.col("alias").alias("_alias"), F.col("model_name").alias("_canonical")))
    joined = df.join(a, F.col(column) == F.col("_alias"), "left")
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop("_alias", "_canonical")


@dataclass
class Batch:
    """The staged inbox: per-arrival status and the typed lines of every arrival."""

    arrivals: DataFrame  # file_name, arrived_at, hall_id, date, status, reason, loaded, data_lines
    lines: DataFrame     # parsed lines of all arrivals with hall_id, date, canonical model_name, loaded

    @property
    def loaded_lines(self) -> DataFrame:
        """Batch lines of loading files, ranked per key in first-write order (``line_rank``)."""
        w = Window.partitionBy(*KEY).orderBy(*LINE_ORDER)
        return self.lines.filter("loaded").withColumn("line_rank", F.row_number().over(w))


def stage_inbox(files: DataFrame, halls: DataFrame, prefectures: DataFrame, aliases: DataFrame) -> Batch:
    names = resolve_hall(parse_file_names(files), halls, prefectures)
    lines = parse_snapshots(files)
    per_arrival = lines.groupBy(*ARRIVAL).agg(
        F.count("*").alias("data_lines"),
        F.max(F.col("unit_no").isNull().cast("int")).cast("boolean").alias("bad_unit_no"))
    arrivals = files.select(*ARRIVAL).distinct().join(per_arrival, ARRIVAL, "left") \
        .join(names.select("file_name", "hall_id", "date", "status"), "file_name")
    reason = F.when(F.col("status") != "ok", F.col("status")) \
        .when(F.coalesce("bad_unit_no", F.lit(False)), F.lit("bad_unit_no"))
    arrivals = arrivals.select(*ARRIVAL, "hall_id", "date", "status", reason.alias("reason"),
                               reason.isNull().alias("loaded"),
                               F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"))
    staged = canonical_names(lines, aliases).join(
        arrivals.select(*ARRIVAL, "hall_id", "date", "status", "loaded"), ARRIVAL)
    return Batch(arrivals=arrivals, lines=staged)


def existing_keys(results: DataFrame, keys: DataFrame) -> DataFrame:
    """The warehouse keys among ``keys``: a semi join that only scans the key columns of
    the facts; the (small) batch side is broadcast when Spark's size check allows."""
    return results.select(*KEY).join(keys.select(*KEY).distinct(), KEY, "left_semi")


def classify_lines(batch: Batch, results: DataFrame) -> DataFrame:
    """Loaded batch lines with ``outcome``: inserted, skipped_existing or skipped_repeat."""
    lines = batch.loaded_lines
    known = existing_keys(results, lines).withColumn("_existing", F.lit(True))
    marked = lines.join(known, KEY, "left")
    outcome = F.when(F.col("_existing").isNotNull(), "skipped_existing") \
        .when(F.col("line_rank") == 1, "inserted").otherwise("skipped_repeat")
    return marked.withColumn("outcome", outcome).drop("_existing")


def new_rows(batch: Batch, results: DataFrame) -> DataFrame:
    """The lines that become warehouse rows: first line of each key not yet stored."""
    return classify_lines(batch, results).filter(F.col("outcome") == "inserted")


def months(batch: Batch) -> list[str]:
    """The months, as yyyy-MM, for which loading files bring lines."""
    rows = batch.arrivals.filter("loaded").select(F.date_format("date", "yyyy-MM").alias("month")).distinct().collect()
    return sorted(r["month"] for r in rows)


def ingest_audit(batch: Batch, results: DataFrame) -> DataFrame:
    """Per arrival: loaded or the first failing reason, data lines and line outcomes."""
    counts = classify_lines(batch, results).groupBy(*ARRIVAL).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("inserted", "skipped_existing", "skipped_repeat")])
    out = batch.arrivals.join(counts, ARRIVAL, "left")
    return out.select(*ARRIVAL, "loaded", "reason", "data_lines",
                      *[F.when(F.col("loaded"), F.coalesce(o, F.lit(0))).otherwise(F.lit(0)).cast("long").alias(o)
                        for o in ("inserted", "skipped_existing", "skipped_repeat")])


def merged_results(before: DataFrame, inserted: DataFrame) -> DataFrame:
    """The warehouse after a load: every earlier row (source 'existing') and the inserted
    ones (source = their file name)."""
    existing = before.select(*KEY, *TUPLE, F.lit("existing").alias("source"))
    return existing.unionByName(inserted.select(*KEY, *TUPLE, F.col("file_name").alias("source")))


def ingest_conflicts(batch: Batch, results_named: DataFrame) -> DataFrame:
    """Keys whose stored row and batch lines (or two lines) disagree on the figures."""
    lines = batch.loaded_lines
    stored = results_named.join(lines.select(*KEY).distinct(), KEY, "left_semi") \
        .select(*KEY, *TUPLE, F.lit(None).cast("string").alias("file_name"),
                F.lit(0).alias("line_rank"), F.lit(True).alias("stored"))
    versions = lines.select(*KEY, *TUPLE, "file_name", "line_rank", F.lit(False).alias("stored")) \
        .unionByName(stored)
    winner = F.min_by(F.struct(F.col("file_name"), F.col("game"), F.col("medals")),
                      F.when(F.col("stored"), F.lit(0)).otherwise(F.col("line_rank")))
    grouped = versions.groupBy(*KEY).agg(
        F.size(F.collect_set(F.struct(*TUPLE))).cast("long").alias("versions"),
        F.count_if(~F.col("stored")).alias("lines"),
        F.max(F.col("stored").cast("int")).cast("boolean").alias("_has_stored"),
        winner.alias("_win"))
    return grouped.filter(F.col("versions") >= 2).select(
        *KEY, "versions", "lines",
        F.when(F.col("_has_stored"), F.lit("existing")).otherwise(F.col("_win.file_name")).alias("kept_source"),
        F.col("_win.game").alias("kept_game"), F.col("_win.medals").alias("kept_medals"))


def next_id(df: DataFrame, column: str) -> int:
    """One past the largest id of a dimension (a single scalar brought to the driver)."""
    top = df.agg(F.max(column)).first()[0]
    return int(top or 0) + 1


def assign_new_ids(new: DataFrame, column: str, first_id: int, order: list[str]) -> DataFrame:
    """Consecutive ids from ``first_id`` for the new dimension members, in ``order``.

    The members are sorted across partitions and stored.  Each is then numbered within its own partition, after
    the members of all partitions before it, so no task sees more than one partition."""
    placed = checkpointed(new.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()))
    partition, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    counts = placed.groupBy(partition.alias("_partition")).count().sort("_partition").collect()
    starts = accumulate((r["count"] for r in counts), initial=first_id)
    offsets = placed.sparkSession.createDataFrame(
        [(r["_partition"], start) for r, start in zip(counts, starts)], "_partition long, _start long")
    return placed.withColumn("_partition", partition).join(F.broadcast(offsets), "_partition") \
        .withColumn(column, F.col("_start") + row).drop("_partition", "_place", "_start")


def upsert_models(models: DataFrame, candidate_names: DataFrame) -> DataFrame:
    """The model dimension after adding unseen names (exact match) with new ids."""
    new = candidate_names.select(F.col("model_name").alias("name")).distinct() \
        .join(models.select("name"), "name", "left_anti")
    added = assign_new_ids(new, "model_id", next_id(models, "model_id"), ["name"])
    return models.select("name", "model_id", F.lit(False).alias("is_new")) \
        .unionByName(added.select("name", "model_id", F.lit(True).alias("is_new")))


def upsert_halls(halls: DataFrame, prefectures: DataFrame, names: DataFrame) -> DataFrame:
    """The hall dimension after registering unseen (prefecture, hall) pairs of valid file
    names whose prefecture is known; a name used in another prefecture is a new hall."""
    pref = catalogue(prefectures.select("prefecture_id", F.col("name").alias("prefecture")))
    candidates = names.filter("valid").select("prefecture", F.col("hall_name").alias("name")).distinct() \
        .join(pref, "prefecture")
    new = candidates.join(halls.select("name", "prefecture_id"), ["name", "prefecture_id"], "left_anti")
    added = assign_new_ids(new, "hall_id", next_id(halls, "hall_id"), ["prefecture_id", "name"])
    return halls.select("hall_id", "name", "prefecture_id", F.lit(False).alias("is_new")) \
        .unionByName(added.select("hall_id", "name", "prefecture_id", F.lit(True).alias("is_new")))


def _grams(text: F.Column) -> F.Column:
    """Distinct 1- and 2-character substrings of ``text`` (the hall-side search index)."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    ones = F.transform(starts, lambda i: F.substring(text, i, 1))
    twos = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))), lambda i: F.substring(text, i, 2))
    return F.array_distinct(F.concat(ones, twos))


def _substrings(text: F.Column) -> F.Column:
    """Every non-empty substring of ``text`` (used on the short search terms only)."""
    n = F.length(text)
    return F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(
        F.sequence(F.lit(1), n - i + F.lit(1)), lambda ln: F.substring(text, i, ln))))


def rarest_grams(terms: DataFrame, index: DataFrame) -> DataFrame:
    """``_t, _g``: of each term's two-character grams the one with the fewest rows in ``index (_g)``.
    A term of one character is its own gram."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("_t") - 1, F.lit(1)))
    grams = terms.select("_t", F.explode(F.transform(starts, lambda i: F.substring(F.col("_t"), i, 2))).alias("_g"))
    held = index.groupBy("_g").agg(F.count("*").alias("_names"))
    rank = F.struct(F.coalesce("_names", F.lit(0)), "_g")
    return grams.distinct().join(held, "_g", "left").groupBy("_t").agg(F.min_by("_g", rank).alias("_g"))


def find_hall(terms: DataFrame, halls: DataFrame) -> DataFrame:
    """For each search term, halls whose name contains it or is contained in it, ignoring
    ASCII case; suggestion = lowest hall_id, hits = number of such halls.

    Both directions are equi-joins: names inside a term match the term's substrings
    exactly; terms inside a name are looked up in an index of 1-2 character grams, each by its
    gram that the fewest names hold, and then verified.  So a beginning that many names share
    costs nothing, and no term is compared with every hall."""
    t = terms.select("term").distinct().withColumn("_t", ascii_lower(F.col("term")))
    h = halls.select("hall_id", F.col("name").alias("hall_name")).withColumn("_h", ascii_lower(F.col("hall_name")))
    inside_term = t.select("term", "_t", F.explode(F.array_distinct(_substrings(F.col("_t")))).alias("_h")) \
        .join(h, "_h").select("term", "hall_id", "hall_name")
    by_gram = h.select("hall_id", "hall_name", "_h", F.explode(_grams(F.col("_h"))).alias("_g"))
    inside_name = t.join(rarest_grams(t, by_gram), "_t").join(by_gram, "_g") \
        .filter(F.col("_h").contains(F.col("_t"))).select("term", "hall_id", "hall_name")
    hits = inside_term.unionByName(inside_name).distinct()
    best = hits.groupBy("term").agg(F.min("hall_id").alias("hall_id"),
                                    F.min_by("hall_name", "hall_id").alias("hall_name"),
                                    F.count("*").alias("hits"))
    return t.select("term").join(best, "term", "left") \
        .select("term", "hall_id", "hall_name", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
