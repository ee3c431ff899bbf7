"""SentencePiece ids against the library.  All texts here are made up for the tests."""

import os
import random

import pytest
import sentencepiece

from hallpanel.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_those_of_the_library(spark, processor):
    rng = random.Random(1)
    parts = ["a", "b", " ", "  ", "▁", "\n", "é", "日本", "the", "\t", "𝐢", "<s>", "</s>", " word", "\x00", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += [None, "", " ", "   ", "x" * 200_000, "long text " * 100_000, *texts[:10]]
    # The column ids clashes with the one added.
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    got = pieces.decode_ids(pieces.encode_texts(docs, MODEL), MODEL).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = processor.encode(texts[row.doc_id] or "")
        assert row.ids == ids and row.decoded == processor.decode(ids)
    assert pieces.encode_texts(docs.limit(0), MODEL).count() == 0


def test_a_full_table_starts_afresh(processor, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_CHARS", 50)
    table = pieces.WordTable(processor)
    for i in range(30):
        text = f"some words {i} and more of them"
        assert table.encode([text, ""])[0].tolist() == processor.encode(text)
    assert len(table) < 30


def test_pieces_that_cross_markers_are_not_cut(processor):
    table = pieces.WordTable(processor)
    table.usable = False
    assert table.encode(["two words"])[0].tolist() == processor.encode("two words") and not table
