"""Words of whole Arrow batches as flat numpy arrays, without a Python object per word.

A word is a run of ASCII letters and digits and of all characters beyond
ASCII, with A-Z read as a-z.  In UTF-8 every byte of a character beyond ASCII
is 0x80 or more, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FOLD = np.zeros(256, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _FOLD[_low:_high] = np.arange(_low, _high)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can be used as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def packed_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` at a time with their bytes and offsets: about ``most`` bytes, whole texts only."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """Words in reading order: their 64-bit hashes, where they lie in the bytes, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes; 0 for words that aren't longer."""
        down = _power_tables(len(self.sums))[1]
        ends = np.minimum(self.starts + size, self.ends)
        stems = mix((self.sums[ends] - self.sums[self.starts]) * down[self.starts] + np.uint64(size))
        return np.where(ends < self.ends, stems, np.uint64(0))

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of a chunk; equal words have equal hashes anywhere."""
    folded = _FOLD[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = folded != 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(folded * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), sums)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's first; a shorter text with words is one run."""
    counts, n = np.diff(words.offsets), len(words.hashes)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        mixed[: n - k] = mixed[: n - k] * _BASE + words.hashes[k:]
    kept = np.repeat(words.offsets[1:], counts) - np.arange(n) >= size
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.offsets[text] : words.offsets[text + 1]]
        at = words.offsets[text]
        mixed[at], kept[at] = np.sum(own * _power_tables(size)[0][1 : len(own) + 1]), True
    first = np.flatnonzero(kept)
    return mix(mixed[first]), np.searchsorted(first, words.offsets)
