"""Elias-Fano sequences and the trie levels built from them, in memory-mapped arrays."""

from __future__ import annotations

import tempfile

import numpy as np

#: Bits of a key that name the successor; those above name its context.
SUCCESSOR_BITS = 28
#: Steps of a stored code per doubling of a count.
CODE_STEPS = 1024


def mapped(array: np.ndarray) -> np.ndarray:
    """The array, read from an unnamed temporary file that goes when the array does."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        file.write(np.ascontiguousarray(array))
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


class EliasFano:
    """A rising sequence of integers: low bits packed, high bits as a unary bit vector.

    Elements with equal high bits stand next to each other in one bucket. While a sequence is in
    use, `ends` holds where each bucket ends.
    """

    def __init__(self, values: np.ndarray):
        n = self.size = len(values)
        values = values.astype(np.uint64)
        top = int(values[-1]) if n else 0
        self.low_bits = low = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
        bits = np.arange(low, dtype=np.uint64)
        packed = [
            np.packbits(((values[i : i + 8192, None] >> bits) & np.uint64(1)).astype(bool), bitorder="little")
            for i in range(0, n if low else 0, 8192)
        ]
        self.low = mapped(np.concatenate([*packed, np.zeros(8, np.uint8)]))
        flags = np.zeros(n + (top >> low) + 1, bool)  # every bucket closes with a clear bit
        flags[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = True
        self.high, self.length = mapped(np.packbits(flags)), len(flags)
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)
        self.ends = zeros - np.arange(len(zeros))

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.uint64)
        at = i * self.low_bits
        words = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))  # eight bytes from each byte on
        return (words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.ends, i, "right").astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(i)

    def find(self, values: np.ndarray, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """The index of each value, or -1. `begin` and `end` narrow the search to a range per value."""
        out = np.full(len(values), -1)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        todo = np.flatnonzero(high < len(self.ends))
        high = high[todo]
        first, last = np.where(high > 0, self.ends[high - 1], 0), self.ends[high]
        if begin is not None:
            first, last = np.maximum(first, begin[todo]), np.minimum(last, end[todo])
        low = values[todo] & np.uint64((1 << self.low_bits) - 1)
        # Halve each range, as a frequent context has all its successors in few buckets.
        at, stop, open_ranges = first.copy(), last.copy(), np.flatnonzero(first < last)
        while len(open_ranges):
            middle = (at[open_ranges] + stop[open_ranges]) >> 1
            less = self._low(middle) < low[open_ranges]
            at[open_ranges[less]] = middle[less] + 1
            stop[open_ranges[~less]] = middle[~less]
            open_ranges = open_ranges[at[open_ranges] < stop[open_ranges]]
        inside = np.flatnonzero(at < last)
        found = inside[self._low(at[inside]) == low[inside]]
        out[todo[found]] = at[found]
        return out


class TrieLevel:
    """One level of an n-gram trie: contexts, pointers to their successors, and a code for each.

    A successor is stored by the number of its context, so that all of them form one rising
    sequence. `pointers` holds where each context's successors begin.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        """`keys` are distinct and rising: the context above SUCCESSOR_BITS, the successor below."""
        contexts, starts, number = _contexts(keys)
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(starts, len(keys)))
        self.successors = EliasFano(_relative(number, keys))
        self.codes = mapped(codes)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The code of each of the rising `keys`, 0 where the trie hasn't got it.

        Finds each context once, then its successors between the context's two pointers.
        """
        out = np.zeros(len(keys), self.codes.dtype)
        contexts, _, number = _contexts(keys)
        context = self.contexts.find(contexts)
        begin, end = self.pointers[np.maximum(context, 0)], self.pointers[context + 1]
        known = np.flatnonzero(context[number] >= 0)
        number = number[known]
        at = self.successors.find(_relative(context[number], keys[known]), begin[number].astype(np.int64), end[number].astype(np.int64))
        out[known[at >= 0]] = self.codes[at[at >= 0]]
        return out


def _contexts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct contexts of rising keys, where each begins, and the number of each key's context."""
    context = keys >> np.uint64(SUCCESSOR_BITS)
    new = np.concatenate([[True], context[1:] != context[:-1]])[: len(keys)]
    return context[new], np.flatnonzero(new), np.cumsum(new) - 1


def _relative(context: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Successors within the sequence of all contexts."""
    return (context.astype(np.uint64) << np.uint64(SUCCESSOR_BITS)) | (keys & np.uint64((1 << SUCCESSOR_BITS) - 1))


def quantise(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of 16 bits: 0 for none, else within 0.04 percent."""
    return np.where(counts > 0, 1 + np.rint(CODE_STEPS * np.log2(np.maximum(counts, 1))), 0).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for."""
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / CODE_STEPS), 0.0)
