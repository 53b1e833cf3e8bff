"""The trie of shared beginnings of conversations that are put together from parts of stored ones.

A run of turns has a fingerprint that combines like the runs themselves: with P a prime, turn t at
place i adds t * B^i (mod P). So the fingerprints of a head from one conversation and a tail from another
give those of the joined conversation, whose texts are never put together. Conversations whose
fingerprints agree up to a depth share a node of the trie. Each such group is verified through its
turns' references to the stored texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from itertools import count, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fabkpi.functions.ranking import numbered
from fabkpi.functions.running import running_sum
from fabkpi.llm.text import text_or_empty
from fabkpi.session import scratch_path

#: Fingerprints are sums below this prime, of turn references times powers of the base.
PRIME = (1 << 89) - 1
BASE = 0x1F3D5B79A2C4E6081357BDF
PRINT = "decimal(27,0)"
#: Turns of one conversation that are summed in one step.
STRIDE = 10_000
NODE = ["depth", "print"]


@F.pandas_udf(DecimalType(27, 0))
def moved(value: pd.Series, places: pd.Series) -> pd.Series:
    """The fingerprint of a run that begins that many places later, or earlier if negative."""
    return pd.Series([Decimal(int(v) * pow(BASE, int(n), PRIME) % PRIME) for v, n in zip(value, places, strict=True)])


def _modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(Decimal(PRIME)).cast(PRINT)).cast(PRINT)


def reference(salt: int) -> Column:
    """A number of 89 bits for the role and text of a turn, another one for each `salt`."""
    high, low = (F.xxhash64(F.lit(2 * salt + i), "role", "text") for i in (0, 1))
    wide = high.bitwiseAND(F.lit((1 << 63) - 1)).cast("decimal(19,0)") * F.lit(1 << 26).cast("decimal(8,0)")
    return (wide + low.bitwiseAND(F.lit((1 << 26) - 1)).cast("decimal(8,0)")).cast(PRINT)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Per turn: its place `at` in its conversation, from 1, and `print`, the fingerprint of all turns up to it.

    Texts are sorted only where turns of a conversation have the same number and role.
    """
    key = ["conv_id", "turn", "role"]
    tied = turns.groupBy(*key).agg(F.min("ref").alias("a"), F.max("ref").alias("b")).where("a != b").select(*key)
    tied = tied.withColumnsRenamed({name: f"tied_{name}" for name in key})
    same = (F.col("conv_id") == F.col("tied_conv_id")) & F.col("turn").eqNullSafe(F.col("tied_turn")) & (F.col("role") == F.col("tied_role"))
    rows = turns.join(tied, same, "left").withColumn("tie", F.when(F.col("tied_conv_id").isNotNull(), F.col("text")))
    narrow = rows.select(*key, "tie", "ref", "size")
    placed = numbered(narrow, ["conv_id"], [F.col(c).asc_nulls_first() for c in ("turn", "role", "tie", "ref")], "at")
    added = placed.select("conv_id", "at", "ref", "size").withColumn("added", moved("ref", "at"))
    summed = running_sum(added, ["conv_id"], ["at"], "added", "sum", F.floor(F.col("at") / STRIDE))
    return summed.select("conv_id", "at", "ref", "size", _modulo(F.col("sum")).alias("print"))


def _members(prefixes: DataFrame, plans: DataFrame) -> DataFrame:
    """Each planned conversation at each depth: the fingerprint so far, its last turn, and whether it `ends` there."""
    lengths = prefixes.groupBy("conv_id").agg(F.max("at").alias("length"))
    none = F.lit(0).cast(PRINT)
    at = lambda owner, place, name: prefixes.select(F.col("conv_id").alias(owner), F.col("at").alias(place), F.col("print").alias(name))
    plans = (
        plans.join(lengths, "conv_id", "left")
        .join(lengths.select(F.col("conv_id").alias("base_id"), F.col("length").alias("base_length")), "base_id", "left")
        .withColumn("head", F.least("skip", F.coalesce("base_length", F.lit(0))))
        .withColumn("total", F.col("head") + F.greatest(F.coalesce("length", F.lit(0)) - F.col("skip"), F.lit(0)))
        .join(at("base_id", "head", "head_print"), ["base_id", "head"], "left")
        .join(at("conv_id", "skip", "skip_print"), ["conv_id", "skip"], "left")
        .select("conv_id", "base_id", "skip", "head", "total", *(F.coalesce(c, none).alias(c) for c in ("head_print", "skip_print")))
    )
    most = plans.agg(F.max("head")).first()[0] or 0
    first = prefixes.where(F.col("at") <= most).withColumnRenamed("conv_id", "base_id")
    heads = first.join(plans, "base_id").where("at <= head").select("conv_id", F.col("at").alias("depth"), "print", "ref", "size", "total")
    tail = _modulo(F.col("print") - F.col("skip_print"))
    tails = prefixes.join(plans, "conv_id").where("at > skip").select(
        "conv_id",
        (F.col("head") + F.col("at") - F.col("skip")).alias("depth"),
        _modulo(F.col("head_print") + moved(tail, F.col("head") - F.col("skip"))).alias("print"),
        "ref",
        "size",
        "total",
    )
    roots = plans.select("conv_id", F.lit(0).cast("long").alias("depth"), none.alias("print"), none.alias("ref"), F.lit(0).alias("size"), "total")
    every = roots.unionByName(heads).unionByName(tails)
    return every.select("conv_id", *NODE, "ref", "size", (F.col("depth") == F.col("total")).alias("ends"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one node as one row with their ids, comma-joined."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        found = []
        for (depth, mark), same in groupby(rows, key=lambda row: row[:2]):
            ids = [row[2] for row in same]
            found.append((depth, mark, ids[0], ",".join(map(str, ids))))
        columns = zip(*found, strict=True) if found else [[]] * 4
        types = [*batch.schema.types, pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*NODE, "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node, from its rows in order. Only the digest of the open node is held."""
    node, digest, types = None, None, None
    closed = []

    def batch() -> pa.RecordBatch:
        columns = zip(*closed, strict=True) if closed else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[*NODE, "ends_sha256"])

    for rows in batches:
        types = [*rows.schema.types[:2], pa.string()]
        for depth, mark, _, ids in zip(*(column.to_pylist() for column in rows.columns), strict=True):
            if (depth, mark) == node:
                digest.update(b",")
            else:
                if node:
                    closed.append((*node, digest.hexdigest()))
                node, digest = (depth, mark), hashlib.sha256()
            digest.update(ids.encode())
        yield batch()
        closed.clear()
    if node:
        closed.append((*node, digest.hexdigest()))
        yield batch()


def _end_digests(members: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids. The ids of a node may lie in many partitions."""
    kind = members.schema["conv_id"].dataType.simpleString()
    order = [*NODE, "conv_id"]
    ends = members.where("ends").select(*order)
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = ends.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    runs = runs.mapInArrow(_joined_ids, f"depth long, print {PRINT}, first {kind}, ids string")
    return runs.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_digests, f"depth long, print {PRINT}, ends_sha256 string")


def shared_prefixes(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per distinct beginning of the planned conversations, the empty one included.

    `rows` has conv_id, turn, role and text. `plans` has one row per conversation to put together: conv_id,
    base_id and skip. It begins with the first `skip` turns of conversation base_id, or all if there are fewer, and
    goes on with its own turns after its first `skip`.

    Columns: conv_id, the least id among the n_convs conversations that begin so; depth, the number of turns;
    parent_conv_id, the conv_id of the beginning that is one turn shorter; n_children; n_leaves, the childless
    nodes below or at this one; saved_bytes, how much text a store saves that keeps each turn of this node and those
    below it once; ends_sha256, a digest of the ids of the conversations that end here, in order.

    Turns come by number, null first, then by role and text. A null role or text is empty. Repeated rows are turns
    of their own. Rows and plans without a conv_id are left out, as are other columns.
    """
    spark = rows.sparkSession
    texts = rows.where("conv_id is not null").select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    plans = plans.where("conv_id is not null").select("conv_id", "base_id", F.col("skip").cast("long"))
    group = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("ref").alias("ref"), F.max("ref").alias("other"), F.max("size").alias("size")]
    for salt in count():
        turns = texts.withColumn("ref", reference(salt)).withColumn("size", F.octet_length("text"))
        path = scratch_path(spark, "turn-prefixes")
        _prefixes(turns).write.parquet(path)
        prefixes = spark.read.parquet(path)
        path = scratch_path(spark, "trie-members")
        _members(prefixes, plans).write.parquet(path)
        members = spark.read.parquet(path)
        path = scratch_path(spark, "trie-nodes")
        members.groupBy(*NODE).agg(*group).write.parquet(path)
        nodes = spark.read.parquet(path)
        # Equal fingerprints mean equal turns only if each group has one last turn, and each reference one text.
        said = F.struct("role", "text")
        unlike = turns.groupBy("ref").agg(F.min(said).alias("a"), F.max(said).alias("b")).where("a != b")
        if nodes.where("ref != other").isEmpty() and unlike.isEmpty():
            break

    parent = _modulo(F.col("print") - moved("ref", "depth"))
    nodes = nodes.withColumn("up", F.when(F.col("depth") > 0, parent)).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    children = nodes.where("up is not null").groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("print")).agg(F.count("*").alias("n_children"))
    path = scratch_path(spark, "trie-children")
    nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).write.parquet(path)
    nodes = spark.read.parquet(path)

    # The nodes whose least member is the same conversation form one path down to its end. A subtree has the
    # whole paths of its members, but for its own path's part above the top.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = members.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    upto = running_sum(nodes, ["conv_id"], ["depth"], "saved", "upto", F.floor(F.col("depth") / STRIDE))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("print").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return (
        upto.join(below, NODE)
        .join(_end_digests(members), NODE, "left")
        .join(parents, ["depth", "up"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("all_saved") - F.col("upto") + F.col("saved")).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
