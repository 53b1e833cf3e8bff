"""Byte-pair encoding and decoding by depth-first traversal of a trie of distinct words.

The last token of a prefix's encoding is decided by the last tokens of shorter prefixes alone.
So a walk over the trie of distinct words carries one last token per prefix, and a prefix that many
words share is encoded once. A word's encoding is then read off backwards.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fabkpi.llm.text import text_or_empty

END = "</w>"
#: Chunks of text that a task remembers, characters it encodes together, and rows it decodes together.
KEPT_CHUNKS = 400_000
SLICE_CHARS = 3_000_000
SLICE_ROWS = 500
NEVER = 1 << 60


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def token_strings(spec: dict) -> list[str]:
    """The text of each token id of a tokenizer file."""
    known = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
    strings = [""] * (1 + max(known.values()))
    for text, token in known.items():
        strings[token] = text
    return strings


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file whose words end in </w>."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings = token_strings(spec)
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pieces)
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = (vocab[x] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            token = vocab[self.strings[left] + self.strings[right]]
            self.merged[left, right] = rank, token
            self.parts.setdefault(token, (rank, left, right))
        chars = {c: b for b, c in enumerate(byte_characters())}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.size: dict[int, int] = {}
        for text, token in vocab.items():
            ends = text.endswith(END) and text != END
            raw = bytes(chars[c] for c in (text[: -len(END)] if ends else text))
            (self.final if ends else self.inner)[raw] = token
            self.size[token] = len(raw)
        self.longest = max(self.size.values())
        self.pairs: dict[tuple[int, int], bool] = {}
        self.alone: dict[int, bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """True if no merge ever crosses the border between two neighbouring tokens.

        Undoes the later of the two tokens' last merges, again and again, and looks at the pair
        that stood at the border in the meantime: it would have merged if its rank came before
        the merges that took its halves away. Of equal ranks the one further left is first.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        x, y, x_until, y_until, apart = left, right, NEVER, NEVER, True
        while True:
            met = self.merged.get((x, y))
            if met and met[0] < x_until and met[0] <= y_until:
                apart = False
                break
            x_made, y_made = self.parts.get(x, (-1,)), self.parts.get(y, (-1,))
            if x_made[0] > y_made[0]:
                x_until, x = x_made[0], x_made[2]
            elif y_made[0] >= 0:
                y_until, y = y_made[0], y_made[1]
            else:
                break
        self.pairs[left, right] = apart
        return apart

    def stands(self, token: int) -> bool:
        """True if encoding the token's own text gives the token."""
        known = self.alone.get(token)
        if known is None:
            made = self.parts.get(token)
            known = self.alone[token] = made is None or (
                self.stands(made[1]) and self.stands(made[2]) and self._joins(made[1], made[2])
            )
        return known

    def _joins(self, left: int, right: int) -> bool:
        """True if the first merge across the border of two tokens is their own."""
        x, y, x_until, y_until = left, right, NEVER, NEVER
        while True:
            x_made, y_made = self.parts.get(x, (-1,)), self.parts.get(y, (-1,))
            if x_made[0] > y_made[0]:
                x_until, x = x_made[0], x_made[2]
            elif y_made[0] >= 0:
                y_until, y = y_made[0], y_made[1]
            else:
                return True
            met = self.merged.get((x, y))
            if met and met[0] < x_until and met[0] <= y_until:
                return False

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of each distinct word.

        Sorted words visit their trie depth-first, and `last` holds the last token of each prefix along
        the current path. Exactly one token fits the tokens before it. Short ones come first, as they fit most often.
        """
        found, last, before = {}, [0], b""
        pairs, alone, longest, size = self.pairs, self.alone, self.longest, self.size
        for raw, word in sorted((word.encode(), word) for word in set(words)):
            length = len(raw)
            shared, most = 0, min(length - 1, len(before), len(last) - 1)
            while shared < most and raw[shared] == before[shared]:
                shared += 1
            del last[shared + 1 :]
            tokens = self.inner
            for end in range(shared + 1, length + 1):
                if end == length:
                    tokens = self.final
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = tokens.get(raw[start:end])
                    if token is None:
                        continue
                    if start:
                        fits = pairs.get((last[start], token))
                        if fits is None:
                            fits = self.stays_apart(last[start], token)
                        if not fits:
                            continue
                    if alone.get(token) or self.stands(token):
                        break
                else:
                    raise ValueError(f"no token of the vocabulary ends {raw[:end]!r}")
                last.append(token)
            token, at, ids = last.pop(), length, []
            while True:
                ids.append(token)
                at -= size[token]
                if not at:
                    break
                token = last[at]
            found[word], before = ids[::-1], raw
        return found

    def chunks(self, text: str) -> list[str]:
        """The normalised text between white space; special tokens stand in upper case, which no other text has."""
        if "<|" in text and any(mark in text for mark in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return [c for p in parts for c in ([p.upper()] if p in self.special else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split() takes these for white space
            return [c for c in regex.split(r"\p{White_Space}+", text) if c]
        return text.split()


class ChunkStore:
    """The distinct chunks of the texts met so far, each encoded and decoded once."""

    def __init__(self, encoder: WordEncoder):
        self.encoder, self.strings = encoder, pa.array(encoder.strings, pa.string())
        self.marks = {text.upper(): [token] for text, token in encoder.special.items()}
        self.clear()

    def clear(self) -> None:
        self.number = defaultdict(count().__next__)
        self.ids, self.decoded = pa.array([], pa.list_(pa.int32())), pa.array([], pa.string())

    def _add(self, chunks: list[str]) -> None:
        pieces = [self.marks.get(chunk) or self.encoder.pieces.findall(chunk) for chunk in chunks]
        words = self.encoder.encode_words(word for found in pieces for word in found if isinstance(word, str))
        ids = pa.array([[i for x in found for i in (words[x] if isinstance(x, str) else (x,))] for found in pieces], pa.list_(pa.int32()))
        self.ids = pa.concat_arrays([self.ids, ids])
        self.decoded = pa.concat_arrays([self.decoded, joined(ids.offsets, self.strings.take(ids.flatten()))])

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """The ids of each text, and the text that they decode to."""
        if len(self.number) > KEPT_CHUNKS:
            self.clear()
        known, numbers, begins = len(self.number), [], [0]
        for text in texts:
            numbers += map(self.number.__getitem__, self.encoder.chunks(text))
            begins.append(len(numbers))
        self._add(list(islice(self.number, known, None)))
        at = pa.array(numbers, pa.int32())
        ids = self.ids.take(at)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(begins)), ids.values), joined(pa.array(begins), self.decoded.take(at))


def joined(begins: pa.Array, strings: pa.Array) -> pa.Array:
    """The strings of each list, joined by spaces, as the tokenizer file has no decoder."""
    return pc.binary_join(pa.LargeListArray.from_arrays(begins.cast(pa.int64()), strings), " ").cast(pa.string())


def _shipped(docs: DataFrame, path: str) -> str:
    """Send the tokenizer file to all executors; its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `ids`, the token ids of the whole text, and `decoded`, the text that these stand for.

    `tokenizer` is the path of a tokenizer file on the driver. Null and empty texts have no ids.
    Rows repeat as they do in `docs`, null ids stay, and other columns are left out.
    """
    name = _shipped(docs, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ChunkStore(WordEncoder(SparkFiles.get(name)))
        for batch in batches:
            start, sizes = 0, pc.utf8_length(batch.column(1)).to_pylist()
            while start < len(sizes):
                end, chars = start, 0
                while end < len(sizes) and (end == start or chars + sizes[end] <= SLICE_CHARS):
                    chars += sizes[end]
                    end += 1
                ids, decoded = store.encode(batch.column(1).slice(start, end - start).to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), ids, decoded], names=["id", "ids", "decoded"])
                start = end

    source = docs.select(F.col(id_column).alias("id"), text_or_empty(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """`encoded` with `decoded`, the text of its `ids`. Null ids decode to null."""
    name = _shipped(encoded, tokenizer)
    fields = [field for field in encoded.schema.fields if field.name != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            strings = pa.array(token_strings(json.load(file)), pa.string())
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                ids = batch.column("ids")
                begins = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
                text = joined(pa.array(begins), strings.take(ids.flatten()))
                text = pc.if_else(ids.is_valid(), text, pa.scalar(None, pa.string()))
                yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, "decoded"])

    return encoded.select(*(field.name for field in fields)).mapInArrow(decode, StructType([*fields, StructField("decoded", StringType())]))
