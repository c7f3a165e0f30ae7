"""Words of whole Arrow text batches as numpy arrays.

A word is a run of bytes outside a separator set.  Separators are ASCII, so
cutting UTF-8 at them never splits a character.  Words are hashed in bounded
slices of the buffer, so a text of any length costs memory in its own size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Byte-wise lower-casing of A-Z; bytes of longer UTF-8 characters stay.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_SLICE_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... count - 1 modulo 2**64."""
    out = np.full(count, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = _powers(_BASE, _SLICE_BYTES + 1)
_INVERSE_POWERS = _powers(pow(_BASE, -1, 1 << 64), _SLICE_BYTES + 1)


@dataclass
class Words:
    """Words of a batch: byte ranges in `data`, and each text's range of words in `bounds`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """Words of every text; a text's end also ends its last word."""
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], stops[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, fold_case: bool = False, stems: tuple[int, ...] = ()) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every batch and process.

    With `stems`, the first row of the result is that, and one more for each
    length hashes the words cut to so many bytes.
    """
    out = np.zeros((1 + len(stems), len(words)), dtype=np.uint64)
    at = 0
    while at < len(words):
        start = words.starts[at]
        stop = max(at + 1, int(np.searchsorted(words.ends, start + _SLICE_BYTES, "right")))
        piece = words.data[start : words.ends[stop - 1]]
        powers, inverse = _POWERS, _INVERSE_POWERS
        if len(piece) > _SLICE_BYTES:  # a single word longer than a slice
            powers, inverse = _powers(_BASE, len(piece) + 1), _INVERSE_POWERS
        values = _BYTE_VALUES[ASCII_LOWER[piece] if fold_case else piece] * powers[: len(piece)]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        a, b = words.starts[at:stop] - start, words.ends[at:stop] - start
        before, shift = sums[a], inverse[a]
        for row, end in zip(out, [b, *[np.minimum(b, a + n) for n in stems]], strict=True):
            row[at:stop] = mix((sums[end] - before) * shift + (end - a).astype(np.uint64))
        at = stop
    return out if stems else out[0]


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive word hashes, by the run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for i in range(1, length):
        out *= np.uint64(_BASE)
        out += hashes[i : i + n]
    return mix(out)


def run_starts(words: Words, length: int) -> np.ndarray:
    """Which words start a run of `length` words within their own text."""
    left = np.repeat(words.bounds[1:], words.counts) - np.arange(len(words))
    return left >= length
