"""Inbox snapshot files: one CSV per hall and day, named ``<prefecture>_<hall>_<YYYY-MM-DD>.csv``.

The inbox is a table ``(file_name, arrived_at, body)`` holding each arrived file's whole
text.  Bodies are parsed in Spark: split into lines, the header line binds columns by
name (layouts differ between files), and each line is CSV-parsed with quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.layout import spread
from ..functions.text import clean_counter, nonempty, strip_space

FILE_NAME_PATTERN = r"^([^_]+)_(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"

# Header names accepted for each canonical column, in the two snapshot layouts.
HEADER_NAMES = {
    "model_name": ("model_name", "機種名"),
    "unit_no": ("unit_no", "台番号"),
    "game": ("game", "G数"),
    "medals": ("medals", "差枚"),
    "bb": ("BB",),
    "rb": ("RB",),
}
COUNTERS = ("game", "medals", "bb", "rb")
# One CSV field and its trailing comma: a quoted field (quotes doubled inside) or a
# run of non-comma characters.  The possessive quantifiers match without recursion, so that
# neither a very long field nor an unclosed quote can exhaust the stack.
CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def decoded_file_name(encoded) -> F.Column:
    """The file name from ``_metadata.file_name``, which is percent-encoded but leaves '+'
    as it is; '+' is protected first so that decoding does not turn it into a space."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def folder_arrivals(raw: DataFrame) -> DataFrame:
    """(file_name, arrived_at, body) from a whole-text read of snapshot CSV files; the
    arrival time is the file's modification time."""
    return raw.select(decoded_file_name(F.col("_metadata.file_name")).alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("arrived_at"),
                      F.col("value").alias("body"))


def read_snapshot_folder(spark, folder: str, glob: str = "*.csv") -> DataFrame:
    """Every snapshot CSV file in ``folder`` as one inbox row, read as whole text so that the
    header of each file binds its own columns."""
    raw = spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
    return folder_arrivals(raw)


def parse_file_names(files: DataFrame) -> DataFrame:
    """One row per distinct file name: prefecture, hall name and date, or nulls and
    ``valid`` false when the name does not follow the convention or the date is not real."""
    names = files.select("file_name").distinct()
    parts = [F.regexp_extract("file_name", FILE_NAME_PATTERN, i) for i in (1, 2, 3)]
    date = F.try_to_date(nonempty(parts[2]), "yyyy-MM-dd")
    valid = F.col("file_name").rlike(FILE_NAME_PATTERN) & date.isNotNull()
    return names.select(
        "file_name",
        F.when(valid, parts[0]).alias("prefecture"),
        F.when(valid, parts[1]).alias("hall_name"),
        F.when(valid, date).alias("date"),
        valid.alias("valid"),
    )


def csv_fields(line) -> F.Column:
    """The fields of one CSV line as an array of strings, quoting honoured: a quoted
    field loses its quotes and its doubled quotes become single ones."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD), 1)

    def quoted(f):
        return f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)

    return F.transform(raw, lambda f: F.when(
        quoted(f), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def _position(header, names) -> F.Column:
    hits = [F.nullif(F.array_position(header, n), F.lit(0)).cast("int") for n in names]
    return F.coalesce(*hits) if len(hits) > 1 else hits[0]


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Every data line of every distinct arrival as typed columns.

    line_no counts the header as 1; empty lines are skipped; a counter column missing
    from the header gives 0 on every line; '-', empty or unparseable counters are null, and so are
    the columns that a short line lacks.
    Each line is CSV-parsed once, inside the array that is then exploded, so the parsed
    fields reach the typed columns as plain values rather than a re-evaluated parse.
    """
    bodies = spread(files.select("file_name", "arrived_at", "body"), "file_name").distinct()
    lines = F.split(F.regexp_replace("body", "^\ufeff", ""), "\r?\n")
    parsed = bodies.select("file_name", "arrived_at", F.transform(
        lines, lambda ln: F.struct(ln.alias("line"), csv_fields(ln).alias("fields"))).alias("lines"))
    with_header = parsed.withColumn("header", F.transform(F.col("lines")[0]["fields"], lambda h: strip_space(h)))
    exploded = with_header.select(
        "file_name", "arrived_at", "header", F.posexplode_outer("lines").alias("pos", "l"),
    ).filter((F.col("pos") > 0) & (F.col("l.line") != ""))
    positions = {name: _position(F.col("header"), names) for name, names in HEADER_NAMES.items()}

    def cell(name):
        return F.when(positions[name].isNotNull(), F.try_element_at(F.col("l.fields"), positions[name]))

    out = [
        "file_name", "arrived_at", (F.col("pos") + 1).cast("long").alias("line_no"),
        strip_space(cell("model_name")).alias("model_name"),
        clean_counter(cell("unit_no")).alias("unit_no"),
    ]
    for name in COUNTERS:
        out.append(F.when(positions[name].isNull(), F.lit(0).cast("long"))
                   .otherwise(clean_counter(cell(name))).alias(name))
    return exploded.select(*out)
