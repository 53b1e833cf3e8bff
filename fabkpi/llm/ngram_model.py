"""Document scores under a smoothed n-gram model whose counts are spread over many small tries.

The corpus is cut into chunks. Each chunk asks for the training counts of its distinct n-grams.
A question goes to the shard that its n-gram belongs to; the shard adds up the counts that all
chunks sent along, builds Elias-Fano tries from them and answers from these. So an n-gram crosses
the network once per chunk however often it occurs, and no task holds the whole model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.elias_fano import SUCCESSOR_BITS, TrieLevel, quantise, restore
from fabkpi.llm.text import text_or_empty
from fabkpi.session import scratch_path

#: Tokens after which a chunk is closed. It bounds what a task holds, but for one longer document.
CHUNK_TOKENS = 1_500_000
#: Tokens of the corpus per shard.
SHARD_TOKENS = 1_500_000
#: A frequent context's successors are dealt out over this many shards, by the length of the n-gram. Longer contexts are rarer.
SPREAD = {1: 1, 2: 16}
LONG_SPREAD = 4
#: Weight of the next shorter context, in tokens.
PRIOR_TOKENS = 500.0
#: Hash of the end of a text, which also stands before its first word.
END = np.uint64(0)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX


def pack(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), codec="zstd", asbytes=True) if array.size else b""


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    if not size:
        return np.array([], kind)
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd"), kind)


def pack_planes(array: np.ndarray) -> bytes:
    """Packed with the first bytes of all numbers first, then the second ones and so on, which takes less room."""
    return pack(array.view(np.uint8).reshape(len(array), array.itemsize).T.copy())


def unpack_planes(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return unpack(data, width * size, np.uint8).reshape(width, size).T.copy().view(kind).ravel()


def encode_chunk(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct token hashes in rising order, the number of each token, and tokens per text.

    Tokens are the words between ASCII white space with A-Z lower-cased, then the end of the text.
    """
    numbers: dict[bytes, int] = {b"": 0}
    tokens, sizes = [], []
    for text in texts:
        words = text.lower().split()
        words.append(b"")
        sizes.append(len(words))
        tokens.append(np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.uint32, len(words)))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(word) if word else int(END) for word in numbers), np.uint64, len(numbers))
    hashes, place = np.unique(hashes, return_inverse=True)
    return hashes, place.astype(np.uint32)[np.concatenate(tokens)], np.array(sizes, np.int32)


class Grams:
    """The distinct n-grams of a chunk, sorted by shard and key, and which of them each token ends."""

    def __init__(self, hashes: np.ndarray, tokens: np.ndarray, sizes: np.ndarray, order: int, shards: int):
        if order == 1:
            keys, self.number = hashes, tokens
        else:
            word = _mix(hashes)[tokens]
            starts = np.cumsum(sizes) - sizes
            place = np.arange(len(tokens)) - np.repeat(starts, sizes)
            context = np.zeros(len(tokens), np.uint64)
            for back in range(1, order):
                before = np.full(len(tokens), _mix(np.array([END]))[0])
                before[back:] = np.where(place[back:] >= back, word[:-back], before[back:])
                context = _mix(context + before)
            bits = np.uint64(SUCCESSOR_BITS)
            keys, self.number = np.unique(((context >> bits) << bits) | (word >> (np.uint64(64) - bits)), return_inverse=True)
        # Neighbouring contexts share a shard, so keys within one differ by little however many shards there are.
        near = ((keys >> np.uint64(SUCCESSOR_BITS)) * np.uint64(shards)) >> np.uint64(64 - SUCCESSOR_BITS)
        spread = np.uint64(SPREAD.get(order, LONG_SPREAD))
        shard = (near + keys % spread * np.uint64(shards) // spread) % np.uint64(shards)
        by_shard = np.argsort(shard, kind="stable")
        place = np.empty_like(by_shard)
        place[by_shard] = np.arange(len(by_shard))
        self.keys, self.number = keys[by_shard], place[self.number]
        shard = shard[by_shard]
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        #: Each shard that has n-grams of this chunk, and where they stand.
        self.parts = [(int(shard[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(shard)], strict=True)]


def _chunks(docs: DataFrame, kind: str) -> DataFrame:
    """Rows of encoded documents, from (id, text, held_out)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held, letters = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            hashes, tokens, sizes = encode_chunk(texts)
            # Frequent words get small numbers here, which pack well, as do the rising hashes of equally frequent ones.
            by_count = np.argsort(-np.bincount(tokens, minlength=len(hashes)), kind="stable")
            rank = np.empty(len(hashes), np.uint32)
            rank[by_count] = np.arange(len(hashes), dtype=np.uint32)
            row = {
                "chunk": [uuid.uuid4().int >> 65], "ids": pa.array([ids], pa.list_(id_kind)), "held_out": [held], "sizes": [sizes],
                "n_hashes": [len(hashes)], "hashes": [pack_planes(np.diff(hashes[by_count], prepend=np.uint64(0)))], "tokens": [pack_planes(rank[tokens])],
            }
            return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v) for v in row.values()], names=list(row))

        for batch in batches:
            id_kind = batch.column(0).type
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py()
                ids.append(batch.column(0)[i].as_py())
                held.append(batch.column(2)[i].as_py())
                texts.append(text)
                letters += len(text)
                if letters >= 6 * CHUNK_TOKENS:  # words have about five letters
                    yield chunk()
                    ids, texts, held, letters = [], [], [], 0
        if texts:
            yield chunk()

    return docs.mapInArrow(encode, f"chunk long, ids array<{kind}>, held_out array<boolean>, sizes array<int>, n_hashes long, hashes binary, tokens binary")


def _read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes, held = np.array(row["sizes"], np.int64), np.array(row["held_out"], bool)
    hashes, place = np.unique(np.cumsum(unpack_planes(row["hashes"], row["n_hashes"], np.uint64), dtype=np.uint64), return_inverse=True)
    return hashes, place.astype(np.uint32)[unpack_planes(row["tokens"], int(sizes.sum()), np.uint32)], sizes, held


def _questions(chunks: DataFrame, order: int, shards: int) -> DataFrame:
    """Per chunk, order and shard: the chunk's distinct n-grams with their counts in its training texts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                hashes, tokens, sizes, held = _read_chunk(row)
                known = ~np.repeat(held, sizes)
                for n in range(1, order + 1):
                    grams = Grams(hashes, tokens, sizes, n, shards)
                    counts = np.bincount(grams.number[known], minlength=len(grams.keys)).astype(np.uint32)
                    parts = grams.parts
                    # Keys rise within a shard, so their differences are short numbers.
                    columns = {
                        "chunk": [row["chunk"]] * len(parts), "n": [n] * len(parts), "shard": [s for s, _ in parts], "size": [p.stop - p.start for _, p in parts],
                        "keys": [pack_planes(np.diff(grams.keys[p], prepend=np.uint64(0))) for _, p in parts],
                        "counts": [pack(counts[p]) for _, p in parts],
                    }
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, k) for v, k in zip(columns.values(), (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=list(columns)
                    )

    return chunks.mapInArrow(ask, "chunk long, n int, shard int, size int, keys binary, counts binary")


def _answer(questions: pa.Table) -> pa.Table:
    """Answers of one shard for one order: exact counts of words, quantised ones of longer n-grams."""
    n, sizes = questions["n"][0].as_py(), questions["size"].to_pylist()
    asked = [
        np.cumsum(unpack_planes(data, size, np.uint64), dtype=np.uint64)
        for data, size in zip(questions["keys"].to_pylist(), sizes, strict=True)
    ]
    counts = np.concatenate([unpack(data, size, np.uint32) for data, size in zip(questions["counts"].to_pylist(), sizes, strict=True)])
    keys = np.concatenate(asked)
    keys, counts = keys[counts > 0], counts[counts > 0]
    by_key = np.argsort(keys, kind="stable")
    keys, counts = keys[by_key], counts[by_key].astype(np.int64)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    level = TrieLevel(keys, counts.astype(np.uint64) if n == 1 else quantise(counts))
    return pa.table(
        {
            "chunk": questions["chunk"], "n": questions["n"], "shard": questions["shard"], "size": questions["size"],
            "codes": pa.array([pack_planes(level.lookup(part)) for part in asked], pa.binary()),
            "n_distinct": pa.array([len(keys)] + [0] * (len(asked) - 1), pa.int64()),
        }
    )


def _scorer(order: int, shards: int, total: int, distinct: int, texts: int, prior: float):
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        (row,) = chunks.to_pylist()
        hashes, tokens, sizes, held = _read_chunk(row)
        starts = np.cumsum(sizes) - sizes
        chance = context = None
        for n in range(1, order + 1):
            grams = Grams(hashes, tokens, sizes, n, shards)
            found = sorted((a for a in answers.to_pylist() if a["n"] == n), key=lambda a: a["shard"])
            codes = np.concatenate([unpack_planes(a["codes"], a["size"], np.uint64 if n == 1 else np.uint16) for a in found])
            if n == 1:
                count = codes[grams.number].astype(float)
                known = np.add.reduceat((count > 0).astype(np.int64), starts)
                chance = (count + 1) / (total + distinct + 1)
                base = np.add.reduceat(np.log10(chance), starts)
            else:
                count = restore(codes)[grams.number]
                chance = (count + prior * chance) / (np.maximum(context, count) + prior)
            context = np.concatenate([[0.0], count[:-1]])
            context[starts] = texts
        return pa.table(
            {
                "id": chunks["ids"].combine_chunks().flatten(), "held_out": pa.array(held), "n_tokens": pa.array(sizes), "n_known": pa.array(known),
                "train_tokens": pa.array(np.full(len(sizes), total)), "base_score": pa.array(base), "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
            }
        )

    return score


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 2, prior: float = PRIOR_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every text with an n-gram model that learns from the rows that aren't held out.

    Returns per row of `docs` its id, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (add-one word frequencies) and `score`, both log10 of the
    probability of the whole text. Null text counts as empty, which is one token, its end. Repeated
    rows and null ids stay, a null in `held_out` means false, and other columns are left out.

    Probabilities of longer n-grams lean on shorter ones as if `prior` more tokens had been seen.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).cast("binary").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    kind = source.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "chunks")
    _chunks(source, kind).write.parquet(path)
    chunks = spark.read.parquet(path)
    rows = chunks.select(F.explode(F.arrays_zip("sizes", "held_out")).alias("x")).select("x.*")
    trained = ~F.col("held_out")
    tokens, total, texts = rows.agg(
        F.coalesce(F.sum("sizes"), F.lit(0)), F.coalesce(F.sum(F.when(trained, F.col("sizes"))), F.lit(0)), F.count(F.when(trained, 1))
    ).first()
    shards = 1 + tokens // SHARD_TOKENS
    path = scratch_path(spark, "answers")
    schema = "chunk long, n int, shard int, size int, codes binary, n_distinct long"
    _questions(chunks, order, shards).groupBy("n", "shard").applyInArrow(_answer, schema).write.parquet(path)
    answers = spark.read.parquet(path)
    distinct = answers.where("n = 1").agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    result = f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return scored.applyInArrow(_scorer(order, shards, total, distinct, texts, prior), result).withColumnRenamed("id", id_column)
