"""Near copies by SimHash fingerprints.

Fingerprints that differ in few bits agree on whole blocks of bits. So only fingerprints that
share enough blocks are compared, and the Hamming distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.components import connected_components
from fabkpi.llm.text import pack, text_or_empty, unpack
from fabkpi.session import scratch_path

SEED = 42
#: Fingerprints of one bucket that a task compares at once. Larger buckets are dealt out in parts.
BUCKET_PART = 50_000
LINKS = "a long, b long, bucket long, part int"


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    A-Z count as lower case. Text with fewer words than a shingle is one shingle, text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [*accumulate(map(len, words), lambda end, size: end + 1 + size)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `print`, the fingerprint of the whole text. Null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, print long").withColumnRenamed("id", id_column)


def _differing_bits(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    # numpy counts the bits of a signed number's absolute value, so the sign has to go.
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all prints within `distance` of each other, at most one fewer than there are prints.

    A print that is linked already needs no second link, so a large group of copies costs one
    comparison each rather than one per pair.
    """
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _differing_bits(prints[left], prints[at]) <= distance
            if near.any():
                found = left[near]
                links += [(prints[at], prints[i]) for i in found]
                queue += found.tolist()
                left = left[~near]
    return links


def _linker(distance: int, part: int | None):
    """Links within each bucket, from rows (bucket, print) sorted by bucket.

    Where a bucket outgrows `part`, its rows come back with the number of their part instead.
    """

    def close(bucket: int, prints: np.ndarray, number: int) -> Iterator[pa.RecordBatch]:
        n = len(prints)
        if number >= 0:
            yield batch(prints, None, np.full(n, bucket), np.full(n, number, np.int32))
        elif n > 1 and (links := spanning_links(prints, distance)):
            a, b = np.array(links, np.int64).T
            yield batch(a, b, None, None)

    def batch(a, b, bucket, number) -> pa.RecordBatch:
        empty = lambda kind: pa.nulls(len(a), kind)
        columns = [pa.array(a, pa.int64()), empty(pa.int64()) if b is None else pa.array(b, pa.int64())]
        columns += [empty(pa.int64()) if bucket is None else pa.array(bucket, pa.int64())]
        columns += [empty(pa.int32()) if number is None else pa.array(number, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b", "bucket", "part"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The bucket that the last batch ended with may go on in the next.
        open_bucket, kept, number = None, np.array([], np.int64), -1
        for rows in batches:
            buckets, prints = (rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(buckets):
                continue
            edges = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]])
            if buckets[0] == open_bucket:
                kept = np.concatenate([kept, prints[: edges[1]]])
                edges = edges[1:]
            if len(edges) > 1:  # the open bucket is complete
                if open_bucket is not None:
                    yield from close(open_bucket, kept, number)
                number = -1
                sizes = np.diff(edges)[:-1]
                pairs = edges[:-2][sizes == 2]
                near = pairs[_differing_bits(prints[pairs], prints[pairs + 1]) <= distance]
                if len(near):
                    yield batch(prints[near], prints[near + 1], None, None)
                for i in np.flatnonzero(sizes > 2):
                    yield from close(0, prints[edges[i] : edges[i + 1]], -1)
                open_bucket, kept = buckets[-1], prints[edges[-2] :]
            while part and len(kept) > part:
                number += 1
                yield from close(open_bucket, kept[:part], number)
                kept = kept[part:]
                if len(kept) <= part:
                    number += 1
                    break
        if open_bucket is not None:
            yield from close(open_bucket, kept, number)

    return link


def _links(buckets: DataFrame, distance: int, part: int | None) -> DataFrame:
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linker(distance, part), LINKS)


def print_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct `print` values within `distance` bits.

    The bits are cut into distance + 2 blocks. Two prints within the distance agree on at least two
    blocks, so each print goes into one bucket per pair of blocks.
    """
    blocks = distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    keys = [
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(one | other)).cast("long")))
        for i, (one, other) in enumerate(combinations(masks, 2))
    ]
    spark = prints.sparkSession
    path = scratch_path(spark, "print-links")
    _links(prints.select(F.explode(F.array(*keys)).alias("bucket"), "print"), distance, BUCKET_PART).write.parquet(path)
    found = spark.read.parquet(path)
    links, parted = found.where("b is not null").select("a", "b"), found.where("part is not null")
    if parted.isEmpty():
        return links
    # Every two parts of a large bucket meet once, each time as a bucket of their own.
    parts = parted.groupBy("bucket").agg((F.max("part") + 1).alias("parts"))
    pairs = parted.join(parts, "bucket").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = pairs.select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"), F.col("a").alias("print"))
    return links.union(_links(met, distance, None).select("a", "b"))


def group_near_copies(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of `docs`: its id, `print`, and `component_id`, the smallest id of its group.

    Documents are in one group if a chain of fingerprints, each within `distance` bits of the next,
    connects them. Texts without words share the fingerprint zero. Repeated rows and null ids stay;
    a group in which every id is null has a null component_id. Other columns are left out.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "prints")
    fingerprints(docs, shingle, id_column, text_column).write.parquet(path)
    prints = spark.read.parquet(path)
    # Exact copies share a fingerprint, so groups of any size are one row from here on.
    distinct = prints.groupBy("print").agg(F.min(id_column).alias("first"))
    found = connected_components(print_links(distinct.select("print"), distance))
    members = distinct.join(found.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    ids = members.groupBy("component").agg(F.min("first").alias("component_id"))
    path = scratch_path(spark, "print-groups")
    members.join(ids, "component").select("print", "component_id").write.parquet(path)
    # Both sides are read from files, which lets Spark split the rows of a frequent fingerprint.
    return prints.join(spark.read.parquet(path), "print").select(id_column, "print", "component_id")


def keep_one_each(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`docs` with one document of each group of near copies, that with the smallest id.

    A null id counts as the smallest, and of rows with equal ids the smallest text hash decides.
    Of rows that are equal in id and text one stays.
    """
    columns = {"id": id_column, "text": text_column}
    keyed = pack(docs, **columns).withColumn("key", F.xxhash64("id", "text"))
    rows = keyed.select(F.struct("id", "key").alias("at"), "text")
    kept = group_near_copies(rows, shingle, distance, "at", "text").select(F.col("component_id.key").alias("key"))
    return unpack(keyed.join(kept.distinct(), "key", "left_semi").dropDuplicates(["key"]), docs.columns, **columns)
