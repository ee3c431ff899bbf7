"""Spelling groups against all pairs of words.  All texts here are made up for the tests."""

import random
import re
from collections import Counter

from hallpanel.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_pairs(texts):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def groups(spark, texts):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    rows = spelling.group_spellings(docs).collect()
    assert len(rows) == len({r.word for r in rows})
    return {tuple(r) for r in rows}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abÀÿé", k=rng.randrange(5, 9))) for _ in range(300)] + ["Straße" + "e" * 3000, "Straße" + "e" * 3001]
    texts = [" ".join([w] * int(5 ** rng.uniform(0.5, 4))) for w in words]
    texts += [None, "", "1 2 3", "Letter-LETTER letteR,letter\nletter ×÷×÷×÷", "naïve" * 3, *texts[:5]]
    expected = by_pairs(texts)
    assert any(r[1] != r[2] for r in expected) and len(expected) > 100
    assert groups(spark, texts) == expected
    # Several filters of one length, broadcast in several passes, find the same.
    monkeypatch.setattr(spelling, "SHARD_BITS", 640)
    monkeypatch.setattr(spelling, "PASS_SHARDS", 3)
    assert groups(spark, texts) == expected


def test_no_words(spark):
    assert groups(spark, [None, "", "short words only"]) == set() and groups(spark, []) == set()
