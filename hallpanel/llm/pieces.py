"""SentencePiece encoding and decoding.

In most SentencePiece vocabularies no piece crosses a white space marker, so the pieces of a text are those of its
marked words one after the other.  Each task keeps a table of distinct marked words: a word is segmented when it is
first seen, and texts get their ids by looking up their words in order.  Texts stay in their partitions; a table
for the whole corpus would have to shuffle all of them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, small_batches

MARK = "▁"
FIRST = "a"               # a word put before new ones, so that all of them start with a marker
AT_ONCE = 1_000_000       # characters that a task segments or looks up at once
TABLE_CHARS = 5_000_000   # a task's table starts afresh beyond this many characters
PROBE = "  ﬁ a   b½ "     # white space and characters that normalisers change


def load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def marked_words(text: str) -> list[str]:
    """``text`` cut before every run of markers that follows another character; each word without its first marker."""
    text = text.replace(MARK, " ")
    if "  " in text or text[:1] == " ":
        return [word[1:] for word in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


class WordTable(dict):
    """Distinct marked word -> its number; ``ids[starts[n]:starts[n + 1]]`` are the ids of word ``n``."""

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        super().__init__()
        pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())]
        self.processor = processor
        self.opens = np.array([p.startswith(MARK) for p in pieces])
        self.blank = np.array([not p.strip(MARK) for p in pieces])
        # Pieces that cross a marker, or a model that changes texts, leave no words to segment alone.
        self.usable = (processor.decode(processor.encode(PROBE)) == PROBE and len(processor.encode(FIRST)) == 1
                       and self.opens[processor.encode(FIRST)[0]] and not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces))
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.new, self.held = [], 0
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def segment_new(self) -> None:
        found, lengths, group, size = [self.ids], [], [], 0
        for i, word in enumerate(self.new):
            group.append(word)
            size += len(word) + 1
            # A word of markers only would run into the next one, so it ends its group.
            if size > AT_ONCE or not word.strip(" ") or i == len(self.new) - 1:
                ids = np.array(self.processor.encode(" ".join([FIRST, *group])), np.int32)
                starts = np.flatnonzero(self.opens[ids] & ~np.r_[False, self.blank[ids[:-1]]])
                found.append(ids[starts[1]:])
                lengths.append(np.diff(np.r_[starts[1:], len(ids)]))
                self.held += size
                group, size = [], 0
        if lengths:
            self.ids = np.concatenate(found)
            self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))]
        self.new = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.usable:
            return [np.array(self.processor.encode(text), np.int32) for text in texts]
        if self.held > TABLE_CHARS:
            self.clear()
        words = [marked_words(text) if text else [] for text in texts]
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        self.segment_new()
        lengths = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)]
        return np.split(ids, ends[np.cumsum([len(w) for w in words])[:-1]])


def in_groups(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, about ``AT_ONCE`` characters at a time; nulls as empty texts."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs (text, ...)`` with ``ids``, the pieces of the whole text, without begin and end ids and without sampling.

    ``model_file`` is read here and sent along with the tasks.  Null and empty texts have no ids.  Rows are
    independent of each other; a column named ``ids`` is replaced.
    """
    small_batches(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(load(model))
        for texts in batches:
            yield pd.Series([ids for group in in_groups(texts) for ids in table.encode(group)], dtype=object)

    return docs.withColumn("ids", encode("text"))


def decode_ids(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs (ids, ...)`` with ``decoded``, the text that the ids stand for; empty for null and for no ids."""
    small_batches(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = load(model)
        for rows in batches:
            yield pd.Series(["" if ids is None or not len(ids) else processor.decode(ids.tolist()) for ids in rows], dtype=object)

    return docs.withColumn("decoded", decode("ids"))


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text decoded from them.

    ``model_file`` defaults to the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), model_file)
    return decode_ids(encoded, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
