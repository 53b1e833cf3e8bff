"""Cleans a corpus of documents in stages and tokenises what is left.

Each stage takes (spark, docs, root) and works on all rows that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabkpi.llm import benchmark_overlap, near_copies, queries, repeated_passages, toxicity, word_pieces
from fabkpi.llm.text import pack, unpack
from fabkpi.session import scratch_path

THRESHOLD = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labels below `root` doesn't take for toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"), queries.id_bucket("doc_id", 5) != 0)
    return unpack(toxicity.score(pack(docs, text="text"), model).where(f"score < {THRESHOLD}"), docs.columns, text="text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_each(docs, shingle=4, distance=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    columns = {"doc_id": "doc_id", "text": "text"}
    return unpack(repeated_passages.remove_repeats(pack(docs, **columns)), docs.columns, **columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark items below `root`; those made up of them go."""
    return benchmark_overlap.remove_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The ids and the decoded text of each document."""
    return word_pieces.encode_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("tokens", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root`; each one's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
