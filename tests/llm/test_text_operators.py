"""Text operators against brute-force versions.  All texts here are made up for the tests."""

import hashlib
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hallpanel.llm import (decontamination, extraction, mixing, quality, repeats, sharding, similarity, substrings,
                           toolcalls, toxicity)

DOCS = "doc_id long, text string, source string, size string"
WORDS = [f"w{i}" for i in range(400)]


def long_text(start: int, n: int = 60, edits: dict | None = None) -> str:
    words = WORDS[start:start + n]
    for at, word in (edits or {}).items():
        words[at] = word
    return " ".join(words)


# Copies, near copies, a shared passage, ties, nulls, blanks, repeated rows and a repeated id.
ROWS = [
    (1, long_text(0), "a"), (2, long_text(0), "a"), (3, long_text(0, edits={2: "x"}), "b"),
    (4, long_text(100) + "\nThe  same LINE here\nrest", None), (5, "the same line here\n" + long_text(200), "b"),
    (6, None, "a"), (7, "", "c"), (8, " \t\n", "c"), (9, "one two", "c"), (9, "one two", "c"), (9, "Other words É é", None),
    (None, long_text(0), "a"), (None, "one two three", None), (10, long_text(100, 30) + " " + long_text(300, 30), "b"),
    (11, "again and again " * 40, "a"), (12, "## || ## ||\n" * 12, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clashes") for row in ROWS], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_quality_measures(docs, no_docs):
    expected = Counter()
    for doc_id, text, _ in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        hit = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n")]
        expected[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                 len(lines) - len(set(lines)), len(hit)] += 1
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows_of(quality.rule_ledger(docs), *columns) == expected
    assert quality.rule_ledger(no_docs).count() == 0


def test_ablation_counts_single_failures(docs):
    ledger = quality.rule_ledger(docs)
    failed = [r.failed for r in ledger.collect()]
    for rule, n_failed, n_only in quality.ablation(ledger, "2025-2").collect():
        bit = 1 << list(quality.RULES).index(rule)
        assert (n_failed, n_only) == (sum(bool(f & bit) for f in failed), failed.count(bit))


def test_similar_groups(docs, no_docs):
    sets = []
    for doc_id, text, _ in ROWS:
        words = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = Counter()
    for i, (doc_id, found) in enumerate(sets):
        ids = [d for (d, _), g in zip(sets, group, strict=True) if g == group[i] and d is not None]
        expected[doc_id, len(found), min(ids, default=None)] += 1
    assert rows_of(similarity.similar_groups(docs), "doc_id", "n_shingles", "component_id") == expected
    kept = [r.doc_id for r in similarity.keep_one_per_group(docs).collect()]
    assert sorted(x for x in kept if x) == [1, 4, 5, 6, 7, 8, 9, 9, 10, 11, 12]
    assert similarity.similar_groups(no_docs).count() == 0


def test_links_reach_through_chains(spark):
    """Each text is close to the next one only."""
    chain = [(i, long_text(0, 200, {j: "z" for j in range(3 * i)}), None, None) for i in range(12)]
    found = similarity.similar_groups(spark.createDataFrame(chain, DOCS)).select("component_id").distinct().collect()
    assert [r.component_id for r in found] == [0]


@pytest.mark.parametrize("frequent", [substrings.FREQUENT, 2, 1])
def test_shared_substrings(docs, no_docs, frequent):
    texts = [((1 << 62) if i is None else i, (t or "").encode()) for i, t, _ in ROWS]
    first: dict = {}
    for i, data in texts:
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(i, first.get(data[k:k + 50], i))
    expected = Counter()
    for i, data in texts:
        cut = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                cut[k:k + 50] = b"\1" * 50
        expected[None if i == 1 << 62 else i, bytes(c for c, gone in zip(data, cut, strict=True) if not gone)] += 1
    found = substrings.remove_shared_substrings(docs, frequent)
    assert Counter((r.doc_id, bytes(r.left)) for r in found.collect()) == expected
    assert substrings.remove_shared_substrings(no_docs, frequent).count() == 0


def cut_repeats(rows, min_words):
    """Brute force: doc_id, text -> what is left and the number of characters cut."""
    fold = lambda line: re.sub(r"\s+", " ", line).strip(" ").lower()
    first, left = {}, Counter()
    texts = {(doc_id, text) for doc_id, text in rows if text is not None}
    # Rows equal in id and text are one document; others rank by id, then by the text's digest.
    for doc_id, text in sorted(texts, key=lambda r: (r[0] is None, r[0], hashlib.md5(r[1].encode()).hexdigest())):
        for at, line in enumerate(text.split("\n")):
            if re.search(r"[^\x20\x09-\x0D]", line):
                first.setdefault(fold(line), (doc_id, text, at))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        size = [len(re.findall(r"[^\x20\x09-\x0D]+", line)) for line in lines]
        repeated = [bool(n) and first[fold(line)] != (doc_id, text, at) for at, (line, n) in enumerate(zip(lines, size))]
        kept = []
        for at in range(len(lines)):
            start, end = at, at
            while start and (repeated[start - 1] or not size[start - 1]):
                start -= 1
            while end < len(lines) and (repeated[end] or not size[end]):
                end += 1
            if not (repeated[at] and sum(size[start:end]) >= min_words):
                kept.append(lines[at] + ("\n" if at < len(lines) - 1 else ""))
        left[doc_id, None if text is None else "".join(kept), len(text or "") - len("".join(kept))] += 1
    return left


@pytest.mark.parametrize("min_words", [1, 20])
def test_repeated_lines(docs, no_docs, min_words):
    expected = cut_repeats([row[:2] for row in ROWS], min_words)
    assert rows_of(repeats.remove_repeats(docs, min_words=min_words), "doc_id", "text", "n_removed") == expected
    assert repeats.remove_repeats(no_docs).count() == 0
    if min_words == 1:
        cut = repeats.remove_repeats(docs, min_words=1).where("doc_id = 5").first()
        assert [tuple(x) for x in cut.removed] == [(0, len("the same line here\n"))]


def test_repeated_lines_of_a_whole_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    expected = cut_repeats([tuple(r) for r in table.collect()], repeats.MIN_WORDS)
    assert rows_of(repeats.remove_repeats(table), "doc_id", "text", "n_removed") == expected
    assert sum(n for (_, _, cut), n in expected.items() if cut) > 50


def words_in_repeated_passages(rows, n):
    """Brute force: doc_id, text -> the words outside every run of ``n`` words that stands earlier."""
    words = {row: re.findall(r"[^\x20\x09-\x0D]+", row[1].lower()) for row in rows if row[1] is not None}
    first, left = {}, Counter()
    for row in sorted(words, key=lambda r: (r[0] is None, r[0], hashlib.md5(r[1].encode()).hexdigest())):
        for at in range(len(words[row]) - n + 1):
            first.setdefault(tuple(words[row][at:at + n]), (row, at))
    for row in rows:
        own = words.get(row, [])
        gone = {k for at in range(len(own) - n + 1) if first[tuple(own[at:at + n])] != (row, at) for k in range(at, at + n)}
        left[row[0], None if row[1] is None else tuple(w for k, w in enumerate(own) if k not in gone)] += 1
    return left


@pytest.mark.parametrize("n", [3, 20])
def test_passages_that_begin_inside_lines(spark, docs, odd, n):
    whole = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    for table, rows in ((docs, [row[:2] for row in ROWS]), (spark.createDataFrame(whole, "doc_id long, text string"), whole)):
        # No run of lines is long enough here, so that only passages are cut.
        found = repeats.remove_repeats(table, min_words=10**9, passage_words=n).select("doc_id", "text", "n_removed").collect()
        left = Counter((r.doc_id, None if r.text is None else tuple(re.findall(r"[^\x20\x09-\x0D]+", r.text.lower()))) for r in found)
        assert left == words_in_repeated_passages(rows, n)
        assert sum(r.n_removed > 0 for r in found) > 3


def test_text_around_a_passage_stays(spark):
    passage = long_text(0, 30)
    texts = [passage, f"before {passage} after", f"one\n{passage}\ntwo", f"three {passage.upper()}\nfour", f"five\n{passage} six"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeats.remove_repeats(table, passage_words=20).collect()}
    assert [found[i].text for i in range(5)] == [passage, "before after", "one\ntwo", "three \nfour", "five\nsix"]
    assert [tuple(x) for x in found[1].removed] == [(7, 8 + len(passage))]


def test_contamination(spark, docs, no_docs):
    items = spark.createDataFrame([(1, long_text(110, 20)), (2, "Two"), (2, "Two"), (3, None), (4, "é"), (5, long_text(0, 12))],
                                  "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter()
    for doc_id, text, _ in ROWS:
        words, hit, found = word.findall((text or "").translate(low)), set(), set()
        for item_id, item in items.distinct().collect():
            wanted = word.findall((item or "").translate(low))
            size = min(13, len(wanted))
            for s in range(len(wanted) - size + 1 if wanted else 0):
                for k in range(len(words) - size + 1):
                    if words[k:k + size] == wanted[s:s + size]:
                        hit.update(range(k, k + size))
                        found.add(item_id)
        expected[doc_id, len(words), len(hit), tuple(sorted(found))] += 1
    got = decontamination.find_contamination(docs, items).withColumn(
        "items", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == expected
    assert decontamination.find_contamination(no_docs, items).count() == 0
    near = decontamination.find_near(docs, decontamination.benchmark_items(items.where("item_id = 1")), 20)
    assert {(r.doc_id, r.item_id) for r in near.collect()} == {(4, 1), (10, 1)}


def test_toxicity_folds_and_spares_exceptions():
    lexicon = toxicity.Lexicon({" trash ": (0.5, 1e-4), " idi": (0.5, 1e-4)}, 0.1)
    score = lambda text: lexicon.score(text, lexicon.automaton())
    assert score("you 1d1ot") > 0.7 and score("TRаSH talk") > 0.7  # a Cyrillic letter among Latin ones
    assert min(map(score, ("𝐢𝐝𝐢𝐨𝐭", "ídiot", "id!ot", "ｉｄｉｏｔ", "i\u200bdiot"))) > 0.7
    assert score("the trash can is full") < 0.5
    assert score(None) == score("") < 0.5
    assert score("trash " + "word " * 100_000) < score("trash")


def test_learned_lexicon_finds_held_out_texts(spark):
    rows = [(i, long_text(i % 300, 40) + (" grubble" if i % 4 == 0 else ""), None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs.where("doc_id < 300"), labels.where("doc_id < 300"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 300"), lexicon)
    assert found.where("predicted != if(doc_id % 4 = 0, 1, 0)").count() == 0


def test_phrases_of_clean_texts_excuse_terms(spark):
    # "grubble" is made up: an insult, but harmless before "sauce".
    samples = spark.createDataFrame(
        [(1, f"you grubble {w}") for w in "abcdefghij"] + [(0, f"{w} {w}{w} grubble sauce") for w in "klmn"]
        + [(0, "o grubble pie")] * 5 + [(0, None), (1, "grubble")], "toxic int, text string")
    lexicon = toxicity.Lexicon({" grubble ": (0.9, 1e-3)}, 0.1)
    assert toxicity.harmless_phrases(samples, lexicon) == ("grubble sauce",)  # the pie stands in copies only
    assert toxicity.harmless_phrases(samples, toxicity.Lexicon({}, 0.1)) == ()


def test_every_strong_term_enters_the_lexicon():
    # Made-up words; any two of them stand together in each toxic text.
    names = [f"{a}{b}{c}ox" for a in "bcdfghjk" for b in "aeiou" for c in "lmnprstv"]
    samples = [(1, 2, f"{a} {b}") for i, a in enumerate(names) for b in (names[i - 1], names[i - 2], names[i - 3], names[i - 4])]
    lexicon = toxicity.fit_lexicon(samples + [(0, 1, f"clean{i}") for i in range(20_000)], 0.1)
    assert all(any(term.strip() and name.startswith(term.strip()) for term in lexicon.terms) for name in names)


def test_lexicon_means_the_same_when_labels_are_sampled(spark, monkeypatch):
    # Every toxic text holds "grubble"; "wobbly" stands in a fifth of them and in one of 60 clean ones.
    rows = [(i, long_text(i % 300, 40) + (" grubble" if i % 10 == 0 else "")
             + (" wobbly" if i % 50 == 0 or i % 60 == 1 else ""), None, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 10 == 0, 1).otherwise(0).alias("toxic"))
    whole = toxicity.learn_lexicon(docs, labels)
    monkeypatch.setattr(toxicity, "TOXIC_ROWS", 200)
    monkeypatch.setattr(toxicity, "CLEAN_ROWS", 400)
    sampled = toxicity.learn_lexicon(docs, labels)
    assert sampled.prior == whole.prior == pytest.approx(1 / 9, rel=0.01)
    assert sampled.terms.keys() == whole.terms.keys()


def test_sampled_clean_texts_count_for_those_they_stand_for():
    samples = [(1, 2, f"wobbly t{i}") for i in range(20)] + [(0, 2, f"c{i}" + " wobbly" * (i < 2)) for i in range(400)]
    assert any("wob" in term for term in toxicity.fit_lexicon(samples, 0.1).terms)
    assert not toxicity.fit_lexicon(samples, 0.1, clean_weight=5).terms


def test_mixing(docs, no_docs, spark):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    mixed = mixing.mix_sources(many, F.col("doc_id") % 50 + 1)
    for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.01)
    assert mixed.exceptAll(mixing.mix_sources(many.repartition(7), F.col("doc_id") % 50 + 1)).count() == 0
    targets = {r.source: r for r in mixing.source_targets(spark.createDataFrame([("a", 10), ("b", 100), (None, 1)], "source string, size long")).collect()}
    assert targets[None].target == 3 and targets["a"].target == 30 and targets["b"].target == pytest.approx(78)
    assert mixing.mix_sources(docs, F.length("text")).count() == len(ROWS)
    assert mixing.mix_sources(no_docs, F.length("text")).count() == 0


def test_minimax_cuts_are_optimal():
    def best(sizes, parts):
        if parts == 1:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], parts - 1)) for k in range(len(sizes) + 1))
    for sizes in ([5, 1, 1, 9, 2, 2], [0, 0], [7], [3, 3, 3, 3, 3], []):
        cuts = [0, *sharding.minimax_cuts(sizes, 3), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)) == best(sizes, 3)


def test_shards(docs, no_docs):
    found = sharding.shard_contiguous(docs, F.octet_length("text"), F.col("text"), 4).collect()
    assert len(found) == len(ROWS)
    assert len({(r.text, r.shard) for r in found}) == len({r.text for r in found})
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_contiguous(no_docs, F.octet_length("text"), F.col("text"), 4).count() == 0


PAGE = """<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>a<li>b</ul></nav>
<div class="cookie-notice">We use</div><article><h1>Fish &amp; chips</h1><p><b>One<br>two<p>Three   <a href=x>link</a>.</p>
<div class="ad">Buy</div><form><p>mail</p></form></article><div id="comments"><p>nice</p></div>
<script>var t="</p>";</script></body>"""


def test_main_text():
    assert extraction.main_text(PAGE) == "Fish & chips\n\nOne two\n\nThree link."
    assert extraction.main_text(None) == extraction.main_text("") == ""


def test_wrapper_tells_slots_from_fixed_texts(spark):
    page = "<body><p>Welcome</p><div><h2>T{0}</h2>{1}</div><p>Bye</p></body>"
    rows = [(f"http://h.example/{i}", page.format(i, "".join(f"<p>{i} {k}</p>" for k in range(i + 1)))) for i in range(4)]
    rows += [(None, None), ("http://other.example/", "<p>alone"), ("http://other.example/", "<p>alone")]
    found = extraction.extract_text(spark.createDataFrame(rows, "url string, html string"))
    texts = Counter(r.text for r in found.collect())
    assert texts == Counter({"": 1, "alone": 2} | {"\n\n".join([f"T{i}", *(f"{i} {k}" for k in range(i + 1))]): 1 for i in range(4)})


def test_wrappers_work_beside_and_inside_article_elements(spark):
    plain = "<body><div><h2>Welcome</h2><p>Text {0}</p></div></body>"
    article = "<body><article><p>Story {0}</p><h4>Thanks for reading</h4></article></body>"
    rows = [(f"http://h.example/{i}", (article if i > 3 else plain).format(i)) for i in range(8)]
    rows += [("http://copies.example/", article.format("again"))] * 3
    found = extraction.extract_text(spark.createDataFrame(rows, "url string, html string"))
    assert Counter(r.text for r in found.collect()) == Counter(
        {f"Text {i}": 1 for i in range(4)} | {f"Story {i}\n\nThanks for reading": 1 for i in range(4, 8)}
        | {"Story again\n\nThanks for reading": 3})


@pytest.mark.parametrize("n", [5, 2000])
def test_layouts_of_any_length_align_in_order(n):
    page = lambda title, left_out: [[f"p.{k:b}".replace("0", "a").replace("1", "b"), "1", [["#", "1", f"{title if k == 1 else k}"]]]
                                    for k in range(n) if k != left_out]
    merged = extraction.align(page("one", 3), page("other", None))
    expected = page(None, None)
    expected[1][2][0][2] = None
    expected[3][1] = "?"
    assert merged == expected


def test_deep_and_long_pages(spark):
    nested = "<div>" * 5000 + "deep {0}" + "</div>" * 5000
    bare = "<hr>".join(f"{k} {{0}}" for k in range(50_000))
    mixed = "".join(f"<{tag}>{k} {{0}}</{tag}>" for k, tag in enumerate(("p", "h2", "ul", "pre", "dl", "h3", "p") * 3000) if k * k % 11 < 5)
    kinds = {"nested": (nested, 1), "bare": (bare, 50_000), "mixed": (mixed, mixed.count("{0}"))}
    rows = [(f"http://{name}.example/{i}", html.format(i)) for name, (html, _) in kinds.items() for i in range(3)]
    found = extraction.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    for row in found:
        assert len(row.text.split("\n\n")) == next(n for name, (_, n) in kinds.items() if name in row.url)
    assert len(found) == 9


def test_tool_calls(spark):
    calls = spark.createDataFrame(
        [(1, 3, "b", "add", '{"y":1,"x":2}', ["a"]), (1, 5, "a", "add", '{"x":"1"}', []), (1, 5, "a", "add", '{"x":"1"}', []),
         (None, 1, "a", "add", "{}", None), (2, 1, None, "none", "no json", ["zz"]),
         (3, 1, "a", "add", '{"x":1}', ["b"]), (3, 2, "b", "add", '{"x":1}', ["a"])],
        "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 6, "a", "1"), (1, 7, "c", "?"), (None, 2, "a", "lost")],
                                    "conv_id long, turn int, call_id string, content string")
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    found = {(r.conv_id, r.n_calls): r for r in toolcalls.link_tool_calls(calls, results, schemas).collect()}
    assert found[1, 2].record == (
        '{"calls":[{"arguments":{"x":"1"},"faults":["$.x: not of type integer"],"id":"a","result":"1","tool":"add"},'
        '{"arguments":{"x":2,"y":1},"faults":[],"id":"b","result":null,"tool":"add"}],'
        '"conversation":"1","unasked":[{"id":"c","result":"?"}]}')
    assert not found[3, 2].ordered and found[2, 1].n_faulty == 1
    assert (None, 1) in found and (None, 0) in found


def test_reused_call_ids_lose_no_rows(spark):
    calls = spark.createDataFrame(
        [(1, 1, "a", "t", '{"x":1}', []), (1, 1, "a", "t", '{"x":1}', []), (1, 1, "a", "t", '{"x":2}', []), (1, 5, "a", "t", '{"x":3}', ["a"]),
         (2, 1, "a", "t", "{}", [])], "conv_id long, turn int, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 2, "a", "r2"), (1, 3, "a", "r3"), (1, 4, "a", "r4"), (1, 6, "a", "r6"), (2, 2, "a", "only")],
                                    "conv_id long, turn int, call_id string, content string")
    found = {r.conv_id: r for r in toolcalls.link_tool_calls(calls, results, {"t": {}}).collect()}
    assert (found[1].n_calls, found[1].n_answered, found[1].n_ambiguous, found[1].ordered) == (3, 3, 3, True)
    assert [(c["arguments"]["x"], c["result"], c["further"]) for c in json.loads(found[1].record)["calls"]] == [
        (1, "r2", []), (2, "r3", ["r4"]), (3, "r6", [])]
    assert found[2].n_ambiguous == 0 and "ambiguous" not in found[2].record


def test_digest_of_nothing_left(spark):
    docs = spark.createDataFrame([(1, "x" * 60), (2, "x" * 60)], "doc_id long, text string")
    left = {r.doc_id: bytes(r.left) for r in substrings.remove_shared_substrings(docs).collect()}
    assert hashlib.sha256(left[2]).hexdigest() == hashlib.sha256(b"").hexdigest() and left[1] == b"x" * 60
