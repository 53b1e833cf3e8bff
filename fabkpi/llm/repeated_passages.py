"""Passages that repeat across documents, found as sliding runs of sentences.

Every run of consecutive sentences with enough words is hashed. A run that occurs more than once
in the whole corpus keeps its first occurrence; the sentences of all others are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.text import pack, text_or_empty, unpack
from fabkpi.session import scratch_path

#: White space that ends a sentence: after closing punctuation, at a line break, or before a
#: capitalised word, as where pasted text begins in mid-sentence.
BORDER = re.compile(r"\s+(?:(?<=\n)|(?<=[.!?…。！？]\s)|(?<=[.!?…。！？]\s\s)|(?<=[^A-Z]\s)(?=[A-ZÀ-Þ][a-zß-ÿ]))")
#: Marks that end a sentence without white space, but for closing quotes and brackets after them.
FULL_STOPS = "。！？｡．"
_NEXT = rf"(?![\s{FULL_STOPS}」』”’）】]|\Z)"
#: Thai, Lao, Tibetan, Burmese and Khmer put white space between phrases, not words.
_PHRASED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
PHRASE_BORDER = rf"(?<=[{_PHRASED}])\s+"
FULL_STOP_BORDER = rf"(?<=[{FULL_STOPS}]){_NEXT}|(?<=[{FULL_STOPS}][」』”’）】]){_NEXT}"
UNSPACED_BORDER = re.compile(f"{PHRASE_BORDER}|{FULL_STOP_BORDER}|{BORDER.pattern}")
#: Characters of scripts without spaces between words, and how many of them count as a word.
UNSPACED = [(re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"), 2), (re.compile(f"[{_PHRASED}]"), 4)]
ANY_UNSPACED = re.compile("|".join(script.pattern for script, _ in UNSPACED))
#: With fewer words, passages pasted in mid-sentence are found hardly more often, and common lines fall.
MIN_SENTENCES, MIN_WORDS, LONG_SENTENCE = 2, 15, 15
#: Documents that a task takes apart at once, as their runs need many times the memory of the text.
SLICE_ROWS = 500


def sentence_bounds(text: str) -> list[int]:
    """Where sentences begin, and the end of the text. White space belongs to the sentence before it."""
    borders = BORDER if text.isascii() or not ANY_UNSPACED.search(text) else UNSPACED_BORDER
    bounds = [0, *(border.end() for border in borders.finditer(text))]
    return bounds if bounds[-1] == len(text) and len(bounds) > 1 else [*bounds, len(text)]


def _size(part: list[str]) -> int:
    """Words of a sentence. Where a script has no spaces between words, its characters are counted."""
    line = "".join(part)
    if line.isascii():
        return len(part)
    return max(len(part), sum(len(script.findall(line)) // chars for script, chars in UNSPACED))


def runs(text: str, sentences: int, words: int, long_sentence: int) -> list[tuple[int, int, int]]:
    """(hash, first sentence, number of sentences) of each run.

    At each sentence starts the shortest run that has `sentences` sentences and `words` words, and
    at each one ends the shortest such run, so the runs inside a passage reach both of its ends.
    A sentence of `long_sentence` words is also a run of its own. Case and spacing don't count.
    """
    bounds = sentence_bounds(text)
    parts = [text[a:b].lower().split() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    lines = [" ".join(part).encode("utf-8") for part in parts]
    sizes, digest = [_size(part) for part in parts], xxhash.xxh64_intdigest
    spans = {(start, start + 1) for start, size in enumerate(sizes) if size >= long_sentence}
    end = total = 0
    for start, size in enumerate(sizes):
        while end < len(sizes) and (end - start < sentences or total < words):
            total += sizes[end]
            end += 1
        if size and end - start >= sentences and total >= words:
            spans.add((start, end))
        total -= size
    start = total = 0
    for end, size in enumerate(sizes, 1):
        total += size
        while end - start > sentences and total - sizes[start] >= words:
            total -= sizes[start]
            start += 1
        if size and end - start >= sentences and total >= words:
            spans.add((start, end))
    return [(digest(b"\n".join(lines[start:end])), start, end - start) for start, end in sorted(spans)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_ROWS."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def remove_repeats(
    docs: DataFrame,
    sentences: int = MIN_SENTENCES,
    words: int = MIN_WORDS,
    long_sentence: int = LONG_SENTENCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """`docs` with repeated passages cut from the text and `n_removed`, the sentences cut per row.

    The first occurrence is the one with the smallest id, null first, then the smallest text hash
    and position. Rows equal in id and text count as one document and get the same result. Null
    texts stay null. A column of `docs` named n_removed is replaced.
    """
    spark = docs.sparkSession
    source = docs.drop("n_removed")
    columns = {"id": id_column, "text": text_column}
    keyed = pack(source, **columns).withColumn("row", F.xxhash64("id", "text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = [runs(text.as_py(), sentences, words, long_sentence) for text in batch.column(2)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            at = pa.array(np.repeat(np.arange(len(found)), counts))
            flat = [run for document in found for run in document]
            columns = zip(*flat, strict=True) if flat else ((), (), ())
            hashes, starts, sizes = (np.array(column, kind) for column, kind in zip(columns, (np.uint64, np.int32, np.int32), strict=True))
            arrays = [pa.array(hashes.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at), pa.array(starts), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays(arrays, names=["run", "id", "row", "start", "size"])

    texts = keyed.select("id", "row", text_or_empty("text").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "runs")
    texts.mapInArrow(scan, f"run long, id {kind}, row long, start int, size int").write.parquet(path)
    found = spark.read.parquet(path)

    at = F.struct("id", "row", "start")
    first = found.groupBy("run").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.first("size").alias("size")).where("first != last")
    # Joined on the size too, so that both sides are laid out anew and Spark can split a frequent run.
    later = found.join(first.select("run", "size", "first"), ["run", "size"]).where(at != F.col("first"))
    cuts = later.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts, removed = batch.column("text").to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i, spans in enumerate(batch.column("cuts").to_pylist()):
                if spans:
                    bounds = sentence_bounds(texts[i])
                    gone = np.zeros(len(bounds) - 1, bool)
                    for span in spans:
                        gone[span["start"] : span["start"] + span["size"]] = True
                    removed[i] = gone.sum()
                    texts[i] = "".join(texts[i][bounds[k] : bounds[k + 1]] for k in np.flatnonzero(~gone))
            arrays = [batch.column("rest"), batch.column("id"), pa.array(texts, pa.string()), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(arrays, names=["rest", "id", "text", "n_removed"])

    joined = keyed.join(cuts, "row", "left").select("rest", "id", "text", "cuts")
    schema = joined.select("rest", "id", "text", F.lit(0).cast("long").alias("n_removed")).schema
    done = joined.mapInArrow(cut, schema)
    return unpack(done, [*source.columns, "n_removed"], **columns, n_removed="n_removed")
