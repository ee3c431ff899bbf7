"""Main text of web pages, by wrappers inferred per host.

A wrapper is a union-free regular expression over a site's pages, kept as a tree: elements in
order, each of them plain, optional or repeated, and texts that are either fixed or slots.  Pages
of one host are aligned with the wrapper one after another.  A text that differs becomes a slot,
an element that only one side has becomes optional, and runs of equal elements, or of equal groups
of elements, become one repeated group.  Wrappers of parts of a host merge the same way, so a host
of any size is worked off in parallel.

The slots of the wrapper show which part of the page holds the article; all text in that part stays, also what is
the same on other pages.  Where a page has an ``article`` or ``main`` element, only slots in it count, and
the part is the whole element.  A host's pages with and without such an element have a wrapper each, so that
neither hides what is fixed on the other.  Menus, headers, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments are always left out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from html.parser import HTMLParser
from itertools import accumulate
from math import isqrt
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallpanel.session import run_dir

from .common import read_table, small_batches

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
NO_ARTICLE = set("aside button canvas dialog footer form head header iframe menu nav noscript object script select "
                 "style svg template textarea title".split())
# Words of class, id and role attributes that mark something other than the article.
NO_ARTICLE_WORDS = set("ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
                       "comments complementary contentinfo cookie cookies consent disqus footer header masthead menu "
                       "modal nav navbar navigation newsletter notice notices pagination popup promo promoted related "
                       "replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar "
                       "widget".split())
ARTICLES = {"article", "main"}
CLOSED_BY_OPENING = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                     "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LONGEST_GROUP = 3
LONGEST_LAYOUT = 3  # more equal groups with texts between elements are a list
DEEPEST = 60        # elements further down count as part of the one at this depth in the wrapper
TEXT = "#"
SALTS = 64
HOST_SLOTS = 8  # parts of a host's pages that may meet its wrapper in different tasks


class Page(HTMLParser):
    """A page as nested ``[name, children]``, and its texts as ``(path, in_article, text)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root: list = ["html", []]
        self.open = [("", self.root, False, False)]  # tag, node, left out, in an article
        self.words: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], bool, str]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            node = next(n for _, n, _, _ in reversed(self.open) if n)
            node[1].append([TEXT, text])
            path = tuple(n[0] for _, n, _, _ in self.open if n)
            self.blocks.append((path, self.open[-1][3], text))

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag in INLINE:
                self.words.append(" " if tag == "br" else "")
            else:
                self.end_block()
            return
        inline = tag in INLINE
        if not inline:
            self.end_block()
            while self.open[-1][0] in INLINE:
                self.open.pop()
            last = self.open[-1][0]
            if last in CLOSED_BY_OPENING and (CLOSED_BY_OPENING[last] is None or tag in CLOSED_BY_OPENING[last]):
                self.open.pop()
        named = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v]
        marks = set(re.split(r"[^a-z]+", " ".join(named)))
        _, _, out, inside = self.open[-1]
        if tag not in ("html", "body"):
            out = out or tag in NO_ARTICLE or (bool(marks & NO_ARTICLE_WORDS) if tag not in ARTICLES
                                               else bool(marks & {"comment", "comments", "related", "sponsored"}))
        node = None
        if not inline and not out and sum(n is not None for _, n, _, _ in self.open) < DEEPEST:
            node = [f"{tag}.{re.sub(r'[0-9]+', '0', named[0])}" if named else tag, []]
            next(n for _, n, _, _ in reversed(self.open) if n)[1].append(node)
        self.open.append((tag, node, out, inside or tag in ARTICLES))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if any(tag == name for name, *_ in self.open[1:]):
            while self.open[-1][0] != tag:
                self.open.pop()
            self.open.pop()

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.words.append(data)


# A wrapper node is [name, times, content]: times is "1", "?" (optional), "+" (repeated) or "*" (both);
# content is the text or null for a text slot, and the list of children otherwise.  The name of a
# repeated group of several elements lists them.

def to_wrapper(node: list) -> list:
    name, content = node
    return [name, "1", content] if name == TEXT else [name, "1", fold_repeats([to_wrapper(n) for n in content])]


def both_times(a: str, b: str) -> str:
    optional, repeated = any(t in "?*" for t in (a, b)), any(t in "+*" for t in (a, b))
    return {(0, 0): "1", (1, 0): "?", (0, 1): "+", (1, 1): "*"}[optional, repeated]


def fold_repeats(nodes: list, groups: frozenset[str] = frozenset()) -> list:
    """Turn runs of equal elements or groups into one repeated node; also single occurrences of
    ``groups``, which are known to repeat elsewhere."""
    out: list = []
    i = 0
    while i < len(nodes):
        for size in range(1, LONGEST_GROUP + 1):
            unit = [n[0] for n in nodes[i:i + size]]
            times = 1
            while [n[0] for n in nodes[i + times * size:i + (times + 1) * size]] == unit:
                times += 1
            repeated = times > (LONGEST_LAYOUT if TEXT in unit else 1)
            if len(unit) == size and (repeated or size > 1 and " ".join(unit) in groups):
                runs = [nodes[i + k * size:i + (k + 1) * size] for k in range(times)]
                merged = reduce(lambda a, b: [merge_nodes(x, y) for x, y in zip(a, b, strict=True)], runs)
                out.append([unit[0], both_times(merged[0][1], "+"), merged[0][2]] if size == 1
                           else [" ".join(unit), "+", merged])
                i += times * size
                break
        else:
            out.append(nodes[i])
            i += 1
    return out


def merge_nodes(a: list, b: list) -> list:
    if a[0] == TEXT:
        return [TEXT, both_times(a[1], b[1]), a[2] if a[2] == b[2] else None]
    return [a[0], both_times(a[1], b[1]), align(a[2], b[2])]


def common_names(a: list, b: list) -> Iterator[int]:
    """For each position in ``a`` and for its end, how many names its rest has in common with the rests of ``b``, in order.

    The numbers are bits of one integer: the longest common subsequence of ``a[i:]`` and ``b[j:]`` is as long as there are
    zeros in the lowest ``len(b) - j`` bits of the i-th integer.  Only some are kept, and those between them made again
    when their turn comes, so lists of any length take little memory."""
    places: dict[str, int] = {}
    for bit, node in enumerate(reversed(b)):
        places[node[0]] = places.get(node[0], 0) | 1 << bit
    full, every = (1 << len(b)) - 1, isqrt(len(a)) + 1

    def before(row: int, i: int) -> int:
        hits = row & places.get(a[i][0], 0)
        return (row + hits | row - hits) & full

    kept, row = {len(a): full}, full
    for i in reversed(range(len(a))):
        row = before(row, i)
        if i % every == 0:
            kept[i] = row
    for start in range(0, len(a), every):
        end = min(start + every, len(a))
        yield from reversed(list(accumulate(reversed(range(start, end)), before, initial=kept[end]))[1:])
    yield full


def align(a: list, b: list) -> list:
    """Merge two lists of nodes along their longest common subsequence of names; the rest is optional."""
    groups = frozenset(n[0] for n in [*a, *b] if " " in n[0])
    if groups:
        a, b = fold_repeats(a, groups), fold_repeats(b, groups)
    if [n[0] for n in a] == [n[0] for n in b]:
        return fold_repeats([merge_nodes(x, y) for x, y in zip(a, b, strict=True)])
    rows = common_names(a, b)
    row, below = next(rows), next(rows, 0)
    longest = lambda row, j: (~row & (1 << len(b) - j) - 1).bit_count()
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(merge_nodes(a[i], b[j]))
            i, j = i + 1, j + 1
            row, below = below, next(rows, 0)
        else:
            if j == len(b) or i < len(a) and longest(below, j) >= longest(row, j + 1):
                node, i = a[i], i + 1
                row, below = below, next(rows, 0)
            else:
                node, j = b[j], j + 1
            out.append([node[0], both_times(node[1], "?"), node[2]])
    return fold_repeats(out)


def fixed_texts(wrapper: list) -> set[tuple[tuple[str, ...], str]]:
    """``(path, text)`` of the texts that stand once on every page."""
    def walk(node, path):
        name, times, content = node
        if times != "1":
            return
        if name == TEXT:
            if content is not None:
                yield path, content
            return
        for child in content:
            yield from walk(child, (*path, name))
    return set(walk(wrapper, ()))


def article_part(paths: list[tuple[str, ...]]) -> tuple[str, ...]:
    """The path that all ``paths`` share, but no further than to an article element."""
    shared = commonprefix(paths)
    depth = next((i + 1 for i, name in enumerate(shared) if name.split(".")[0] in ARTICLES), len(shared))
    return tuple(shared[:depth])


def main_text(html: str | None, fixed: set | frozenset = frozenset(), fixed_in_articles: set | frozenset = frozenset()) -> str:
    """The article's blocks in page order, two line feeds between them; empty for null.

    ``fixed`` are the texts that pages without an article element have in common, ``fixed_in_articles`` those of
    pages with one.  A page of nothing but such texts is a copy of the others and stays whole."""
    page = Page(html or "")
    inside = [(path, text) for path, hinted, text in page.blocks if hinted]
    blocks, common = (inside, fixed_in_articles) if inside else ([(path, text) for path, _, text in page.blocks], fixed)
    part = article_part([path for path, text in blocks if (path, text) not in common] or [()])
    return "\n\n".join(text for path, text in blocks if path[:len(part)] == part)


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host, kind of page and batch, each from all such pages there."""
    for batch in batches:
        found: dict[tuple[str, bool], tuple[int, list]] = {}
        for host, html in zip(batch["host"], batch["html"], strict=True):
            parsed = Page(html)
            page, key = to_wrapper(parsed.root), (host, any(inside for _, inside, _ in parsed.blocks))
            n, wrapper = found.get(key, (0, page))
            found[key] = n + 1, merge_nodes(wrapper, page)
        yield pd.DataFrame([(*key, n, json.dumps(w)) for key, (n, w) in found.items()],
                           columns=["host", "in_article", "n_pages", "wrapper"])


def _merge_wrappers(parts: pd.DataFrame) -> pd.DataFrame:
    wrapper = reduce(merge_nodes, map(json.loads, sorted(parts["wrapper"])))
    return pd.DataFrame({"host": parts["host"].iloc[:1], "in_article": parts["in_article"].iloc[:1],
                         "n_pages": [parts["n_pages"].sum()], "wrapper": json.dumps(wrapper)})


def with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn("host", F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit(""))))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, in_article, n_pages, wrapper`` (JSON) from all of ``pages (url, html)``; ``in_article`` tells
    pages whose text an article element holds.  Pages without a host form one group; null pages are left out."""
    schema = "host string, in_article boolean, n_pages long, wrapper string"
    parts = with_host(pages).where("html is not null").select("host", "html").mapInPandas(_page_wrappers, schema)
    # A large host's parts first merge in salted groups, so that no task takes them all.
    salted = parts.groupBy("host", "in_article", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))).applyInPandas(_merge_wrappers, schema)
    return salted.groupBy("host", "in_article").applyInPandas(_merge_wrappers, schema)


@lru_cache(maxsize=1000)
def _fixed_of(wrapper: str | None) -> frozenset:
    return frozenset(fixed_texts(json.loads(wrapper))) if wrapper else frozenset()


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages (url, html, ...)``, replacing a column of that name.  Null and empty pages
    get an empty text; repeated rows are extracted each.  Pages may be nested and long without limit."""
    spark = pages.sparkSession
    small_batches(spark)
    kept = [c for c in pages.columns if c != "text"]
    of_kind = lambda wanted: F.max(F.when(F.col("in_article") == wanted, F.struct("n_pages", "wrapper")))["wrapper"]
    # Stored first, so that Spark knows how small the wrappers are and can leave the pages where they lie.
    stored = run_dir(spark, "wrappers")
    infer_wrappers(pages).groupBy(F.col("host").alias("__host")).agg(
        of_kind(False).alias("plain"), of_kind(True).alias("article")).write.parquet(stored)
    wrappers = spark.read.parquet(stored).withColumn("__slot", F.explode(F.sequence(F.lit(0), F.lit(HOST_SLOTS - 1))))
    slot = F.pmod(F.xxhash64("html"), F.lit(HOST_SLOTS))
    joined = with_host(pages.select(F.struct(*kept).alias("__row"), "url", "html")).join(
        wrappers, (F.col("host") == F.col("__host")) & (slot == F.col("__slot")), "left")

    @F.pandas_udf("string")
    def text(html: pd.Series, plain: pd.Series, article: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, _fixed_of(p), _fixed_of(a)) for h, p, a in zip(html, plain, article, strict=True)],
                         dtype="object")

    return joined.select("__row.*", text("html", "plain", "article").alias("text"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Every stored page's main text and its length in code points."""
    return (extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
