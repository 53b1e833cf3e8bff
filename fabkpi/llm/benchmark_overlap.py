"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every passage of the normalised test items. A document's words run through
it once, which gives at each word the longest passage of an item that ends there. Long enough
matches are removed, and documents covered too far are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabkpi.llm.text import pack, text_or_empty, unpack
from fabkpi.session import scratch_path

#: Bytes of words: ASCII letters and digits, and everything beyond ASCII. Text is lower-cased first.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Item words in one automaton. An automaton is what each task holds, so this bounds its memory.
BLOCK_WORDS = 200_000
MATCHES = "hits array<struct<start:int,end:int>>, items array<string>"


class SuffixAutomaton:
    """All passages of several items, whose words are numbers."""

    def __init__(self, window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set[str]] = [set()]
        self.short: dict[int, tuple[int, set[str]]] = {}  # state of a short item: its length and ids
        self.shortest = window

    def add(self, item: str, words: list[bytes]) -> None:
        """Add one item. Call `finish` after the last."""
        numbers, last = [self.words.setdefault(word, len(self.words)) for word in words], 0
        for i, word in enumerate(numbers):
            last = self._extend(last, word)
            if i + 1 >= self.window:
                self.items[last].add(item)
        if 0 < len(numbers) < self.window:
            self.short.setdefault(last, (len(numbers), set()))[1].add(item)
            self.shortest = min(self.shortest, len(numbers))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        at = last
        there = self.next[last].get(word)
        if there is not None:  # another item has this passage
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        new = self._state(self.length[last] + 1, 0, {})
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            there = self.next[at][word]
            self.link[new] = there if self.length[there] == self.length[at] + 1 else self._split(at, word, there)
        return new

    def _split(self, at: int, word: int, there: int) -> int:
        copy = self._state(self.length[at] + 1, self.link[there], dict(self.next[there]))
        self.link[there] = copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def finish(self) -> None:
        """Pass items from longer passages to those they end with, down to the window's length."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            if self.length[link] >= self.window:
                self.items[link] |= self.items[state]

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges inside occurrences of windows, merged and in order, and the items they are from."""
        numbers = np.fromiter(map(self.words.get, words, [-1] * len(words)), np.int64, len(words))
        # Only runs of item words can hold a match.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], numbers >= 0, [False]]).astype(np.int8)))
        runs = edges.reshape(-1, 2)
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        for begin, end in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            self._walk(numbers[begin:end].tolist(), begin, hits, items)
        return hits, items

    def _walk(self, numbers: list[int], begin: int, hits: list[tuple[int, int]], items: set[str]) -> None:
        following, link, length, window = self.next, self.link, self.length, self.window
        state = size = 0
        for at, word in enumerate(numbers, begin + 1):
            there = following[state].get(word)
            while there is None and state:
                state = link[state]
                size = length[state]
                there = following[state].get(word)
            if there is None:
                continue
            state, size, hit = there, size + 1, 0
            if size >= window:
                hit, ancestor = size, state
                while length[link[ancestor]] >= window:
                    ancestor = link[ancestor]
                items |= self.items[ancestor]
            if self.short:
                ancestor = state
                while ancestor:
                    n, names = self.short.get(ancestor, (0, ()))
                    if 0 < n <= size:
                        hit = max(hit, n)
                        items.update(names)
                    ancestor = link[ancestor]
            if hit:
                start = at - hit
                while hits and hits[-1][1] >= start:
                    start = min(start, hits.pop()[0])
                hits.append((start, at))


def normal_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text with A-Z lower-cased."""
    return WORD.findall(text.lower())


def item_blocks(benchmark: DataFrame, window: int) -> Iterator[SuffixAutomaton]:
    """One automaton per block of items, read one after another. There is at least one."""
    automaton, words = SuffixAutomaton(window), 0
    for item, text in benchmark.toLocalIterator():
        found = normal_words(bytes(text))
        if words and words + len(found) > BLOCK_WORDS:
            automaton.finish()
            yield automaton
            automaton, words = SuffixAutomaton(window), 0
        automaton.add(item, found)
        words += len(found)
    automaton.finish()
    yield automaton


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """`docs` with `n_words`, `hits` (merged word ranges inside item windows) and `items`.

    A window is `window` consecutive words of an item; a shorter item is one window. Items without
    words match nothing, rows that share an item id are one item, and a null id counts as empty
    text. Null texts have no words. Columns of `docs` named n_words, hits or items are replaced.

    The benchmark is matched in blocks of bounded size. Between two blocks the documents found so
    far are written to the shared checkpoint folder, so a task only ever holds one automaton.
    """
    return DataFrame.mapInArrow(*_last_block(docs, benchmark, window, text_column, item_column, item_text))


def _last_block(docs: DataFrame, benchmark: DataFrame, window: int, text_column: str, item_column: str = "item_id", item_text: str = "text"):
    """The documents with the matches of all blocks of items but the last, the function that adds those of the last, and the schema it gives."""
    source = docs.drop("n_words", "hits", "items")
    names = source.columns
    schema = StructType([*source.schema.fields, *StructType.fromDDL(f"n_words long, {MATCHES}").fields])
    found = source.select("*", F.lit(0).cast("long").alias("n_words"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("hits"), F.expr("array()").cast("array<string>").alias("items"))
    items = benchmark.select(text_or_empty(item_column), text_or_empty(item_text).cast("binary"))
    position = names.index(text_column)
    match = None
    for automaton in item_blocks(items, window):
        if match:
            path = scratch_path(docs.sparkSession, "overlaps")
            found.mapInArrow(match, schema).write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
        match = _matcher(automaton, position)
    return found, match, schema


def _matcher(automaton: SuffixAutomaton, position: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            earlier = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            counts, hits, items = [], [], []
            for text, spans, names in zip(texts, *earlier, strict=True):
                words = normal_words(text or b"")
                new, of = automaton.match(words)
                counts.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in _merged([*new, *((s["start"], s["end"]) for s in spans)])])
                items.append(sorted(of.union(names)))
            kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string())
            columns = [*batch.columns[:-3], pa.array(counts, pa.int64()), pa.array(hits, kinds[0]), pa.array(items, kinds[1])]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return match


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words in the ranges and what stands between them."""
    at = [(m.start(), m.end()) for m in WORD.finditer(text.lower())]
    kept, start = [], 0
    for first, end in spans:
        kept.append(text[start : at[first][0]])
        start = at[end - 1][1]
    return b"".join([*kept, text[start:]])


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """`docs` without benchmark passages: the matched words go, and so do documents covered beyond `max_coverage`.

    Columns and clean rows, null texts among them, stay as they are.
    """
    found, match, _ = _last_block(pack(docs, text=text_column), benchmark, window, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Matching and cutting share a Python process, as two steps would keep one each.
        for batch in match(batches):
            texts, kept = batch.column("text").to_pylist(), []
            for row, (spans, n_words) in enumerate(zip(batch.column("hits").to_pylist(), batch.column("n_words").to_pylist(), strict=True)):
                kept.append(sum(s["end"] - s["start"] for s in spans) <= max_coverage * n_words)
                if spans and kept[row]:
                    texts[row] = cut_words(texts[row].encode(), [(s["start"], s["end"]) for s in spans]).decode()
            rows = pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], names=["rest", "text"])
            yield rows.filter(pa.array(kept, pa.bool_()))

    return unpack(found.mapInArrow(cut, found.select("rest", "text").schema), docs.columns, text=text_column)
