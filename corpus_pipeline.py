"""From raw documents to training shards.

Toxic documents go, of each group of near copies one document stays, documents that hold benchmark
passages go, the sources are mixed to their target weights and the mix is cut into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallpanel.llm.common import read_table, utf8_bytes, word_count
from hallpanel.llm.decontamination import find_contamination, is_contaminated
from hallpanel.llm.mixing import mix_sources, repeat_copies
from hallpanel.llm.sharding import shard_contiguous
from hallpanel.llm.similarity import keep_one_per_group
from hallpanel.llm.toxicity import learn_lexicon, score_toxicity
from hallpanel.session import run_dir

N_SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    lexicon = learn_lexicon(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, lexicon).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated()).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeat_copies(mix_sources(docs, word_count(F.col("text")))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return shard_contiguous(docs, utf8_bytes(F.col("text")), F.col("text"), N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
