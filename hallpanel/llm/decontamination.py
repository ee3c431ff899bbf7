"""Finding benchmark passages in training documents with a positional inverted index.

The index holds ``(term, document, position)`` for the terms that the benchmark's windows are looked up
by: the rarest ones of each window, by their counts over the whole corpus.  Posting lists are shifted
by the term's offset in the item and intersected on (document, item, start).  Starts on which the lists
agree are compared word by word for exact phrases.  The same postings answer proximity searches.  All of
it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import bind, checkpointed, read_table

WINDOW = 13
RAREST = 2
BROADCAST_TERMS = 200_000  # up to so many terms, documents are matched without shuffling their words
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters beyond ASCII, A-Z in lower case; none for null."""
    return split_words(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER))


def split_words(low: Column) -> Column:
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def index_terms(text: Column) -> Column:
    """The same words with every alphabet in lower case.  ``lower`` is much faster than ``translate``; the
    index may find too much by it, which the comparison of ``plain_words`` corrects."""
    return split_words(F.lower(F.coalesce(text, F.lit(""))))


def with_key(docs: DataFrame) -> DataFrame:
    """``key`` tells documents apart; rows equal in id and text are one document."""
    return docs.withColumn("key", F.struct(F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), F.xxhash64("text").alias("text")))


def look_up(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows of ``tokens`` whose ``term`` is in ``terms (term)``, broadcasting these if they are few."""
    few = terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS
    return tokens.join(F.broadcast(terms) if few else terms, "term", "left_semi")


def item_windows(items: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, words, anchors``: the offsets of each window's rarest terms, from corpus ``counts (term, n)``."""
    counted = (items.select("item_id", "words", F.posexplode(F.transform("words", F.lower)).alias("at", "term"))
               .join(counts, "term", "left")
               .groupBy("item_id", "words")
               .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("counts")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    by_count = F.transform("counts", lambda c: F.struct(c["n"].alias("n"), c["at"].alias("at")))
    rarest = bind(by_count, lambda c: F.transform(
        starts, lambda s: F.transform(F.slice(F.array_sort(F.slice(c, s, window)), 1, RAREST), lambda x: x["at"])))
    return counted.select("item_id", "words", F.array_distinct(F.flatten(rarest)).alias("anchors"))


def index_tokens(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``key, term, position`` of ``terms`` in ``docs (key, text)``."""
    return look_up(docs.select("key", F.posexplode(index_terms(F.col("text"))).alias("position", "term")), terms)


def phrase_starts(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """``key, item_id, words, start``: where an item would start for its posting lists to agree."""
    anchors = windows.select("item_id", "words", F.explode("anchors").alias("at")).select(
        "item_id", "words", "at", F.lower(F.get("words", F.col("at"))).alias("term"))
    shifted = postings.join(anchors, "term").select("key", "item_id", "words", (F.col("position") - F.col("at")).alias("start"))
    return (shifted.groupBy("key", "item_id", "words", "start").agg(F.count("*").alias("n"))
            .where(F.col("n") >= F.least(F.lit(RAREST), F.size("words"))).drop("n"))


def matched_runs(words: Column, item: Column, start: Column, window: int = WINDOW) -> Column:
    """``(from, to)`` in the document of the runs of at least ``window`` equal words (all of a shorter
    item), with the item laid over the document at ``start``."""
    same = F.array_join(F.transform(item, lambda w, i: F.when(F.get(words, start + i) == w, "1").otherwise("0")), "")
    need = F.least(F.lit(window), F.size(item))
    none = F.array().cast("array<struct<from: int, to: int>>")
    return F.aggregate(
        F.split(same, "0"), F.struct(start.cast("int").alias("at"), none.alias("runs")),
        lambda acc, run: F.struct(
            (acc["at"] + F.length(run) + 1).alias("at"),
            F.when(F.length(run) >= need, F.array_append(acc["runs"], F.struct(
                acc["at"].alias("from"), (acc["at"] + F.length(run)).alias("to")))).otherwise(acc["runs"]).alias("runs")),
        lambda acc: acc["runs"])


def covered(runs: Column) -> Column:
    """Length of the union of ``(from, to)`` runs."""
    return F.aggregate(
        F.array_sort(runs), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, run: F.struct(
            F.greatest(acc["end"], run["to"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0), run["to"] - F.greatest(run["from"], acc["end"]))).alias("n")),
        lambda acc: acc["n"])


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    return (benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct())


def corpus_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_windows`` with term counts taken over all of ``docs (text)``."""
    return item_windows(items, term_counts(docs, items), window)


def term_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``term, n``: how often the items' terms occur in all of ``docs``."""
    terms = items.select(F.explode(F.transform("words", F.lower)).alias("term")).distinct()
    return (look_up(docs.select(F.explode(index_terms(F.col("text"))).alias("term")), terms)
            .groupBy("term").agg(F.count("*").alias("n")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside an occurrence of a benchmark window) and ``matches``, an
    array of ``(item_id, runs)``, to ``docs (doc_id, text, ...)``; such columns are replaced.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.  Null and empty texts
    have no words and match nothing; repeated documents are matched alike, repeated items count once.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "matches")]
    rows = with_key(docs.select(F.struct(*kept).alias("row"), "doc_id", "text")).drop("doc_id")
    windows = checkpointed(corpus_windows(docs, benchmark_items(benchmark), window))
    terms = windows.select(F.explode(F.transform("anchors", lambda at: F.lower(F.get("words", at)))).alias("term")).distinct()
    starts = (phrase_starts(index_tokens(rows, terms), windows).groupBy("key")
              .agg(F.collect_list(F.struct("item_id", "words", "start")).alias("starts")))

    empty = F.array().cast("array<struct<item_id: {}, runs: array<struct<from: int, to: int>>>>".format(
        windows.schema["item_id"].dataType.simpleString()))
    matches = bind(plain_words(F.col("text")), lambda words: F.filter(F.transform("starts", lambda s: F.struct(
        s["item_id"].alias("item_id"), matched_runs(words, s["words"], s["start"], window).alias("runs"))),
        lambda m: F.size(m["runs"]) > 0))
    # The one-element generator keeps the optimizer from comparing anew for each column.
    compared = rows.join(starts, "key", "left").select("row", F.explode(F.array(F.struct(
        F.size(index_terms(F.col("text"))).cast("long").alias("n_words"),
        F.when(F.col("starts").isNull(), empty).otherwise(matches).alias("matches")))).alias("m"))
    n_hit = covered(F.flatten(F.transform("m.matches", lambda m: m["runs"])))
    return compared.select(*[F.col(f"row.{c}") for c in kept], "m.n_words", n_hit.cast("long").alias("n_hit"), "m.matches")


def find_near(docs: DataFrame, items: DataFrame, slop: int, n_terms: int = 3) -> DataFrame:
    """Proximity matches ``doc_id, item_id, position``: the item's ``n_terms`` rarest terms (all, if it has fewer)
    stand within ``slop`` words of each other, in any order; ``position`` is where they first do."""
    rare = (items.select("item_id", F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term"))
            .join(term_counts(docs, items), "term", "left")
            .groupBy("item_id").agg(F.slice(F.array_sort(F.collect_list(
                F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term"))), 1, n_terms).alias("rare"))
            .select("item_id", F.size("rare").alias("size"), F.explode("rare.term").alias("term")))
    postings = index_tokens(with_key(docs), rare.select("term").distinct())
    places = (postings.join(rare, "term").groupBy("key", "item_id", "size")
              .agg(F.array_sort(F.collect_set(F.struct("position", "term"))).alias("places")))
    near = F.filter("places", lambda p: F.size(F.array_distinct(F.transform(
        F.filter("places", lambda q: (q["position"] >= p["position"]) & (q["position"] < p["position"] + slop)),
        lambda q: q["term"]))) == F.col("size"))
    return (places.select(F.col("key.id").alias("doc_id"), "item_id", F.get(near, F.lit(0))["position"].alias("position"))
            .where("position is not null"))


def is_contaminated() -> Column:
    """At least one word in twenty lies inside benchmark windows."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and which items those are."""
    found = find_contamination(read_table(spark, root, "documents").select("doc_id", "text"),
                               read_table(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
