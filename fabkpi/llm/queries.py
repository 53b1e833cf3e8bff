"""Jobs on the text tables below one folder. Each takes (spark, root) and returns a DataFrame.

`root` holds documents, labels, benchmark, pages, conversations and embeddings as <table>.parquet. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabkpi.llm import benchmark_overlap, main_text, near_copies, neighbour_graph, ngram_model, prefix_trie, quality_rules, repeated_passages, toxicity, url_filter, whitening, word_pieces
from fabkpi.llm.text import id_bucket

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a trigram model that leaves out each seventh id bucket."""
    held_out = id_bucket("doc_id", 7) == 2
    return ngram_model.score_documents(_table(spark, root, "documents"), held_out, order=3)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    groups = near_copies.group_near_copies(_table(spark, root, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words inside benchmark passages, and the items that they come from."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_overlap.find_overlaps(docs, _table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.extract_main_text(_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its token ids and of the decoded text."""
    return word_pieces.encode_documents(_table(spark, root, "documents"), tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic. Every fifth id bucket is kept out of training."""
    docs, held_out = _table(spark, root, "documents").select("doc_id", "text"), id_bucket("doc_id", 5) == 0
    model = toxicity.train(docs, _table(spark, root, "labels"), ~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The host, path, matching rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, root, "pages"), rules)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and failed quality rules of every document, and whether the latest policy keeps it."""
    ledger = quality_rules.assess(_table(spark, root, "documents"))
    return ledger.withColumns(
        {
            "base_failed": ~quality_rules.passes(quality_rules.BASE_RULES),
            "kept": quality_rules.passes(quality_rules.POLICIES["v2"]),
        }
    )


def passage_removals(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, already has."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return neighbour_graph.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    return whitening.whiten(_table(spark, root, "embeddings"), components=16)


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Shared beginnings of all conversations, each begun with up to eight turns of the first one of its block of five."""
    rows = _table(spark, root, "conversations")
    skip = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    plans = rows.select("conv_id").distinct().select("conv_id", (F.col("conv_id") - F.col("conv_id") % 5).alias("base_id"), skip.alias("skip"))
    return prefix_trie.shared_prefixes(rows, plans).withColumnRenamed("saved_bytes", "saved_tokens")
