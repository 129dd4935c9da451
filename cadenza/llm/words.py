"""Vectorised word hashing of Arrow text columns.

Operators that compare texts word by word need a fast, stable 64-bit value for
every word and for every run of k words. Both come from polynomials over
integers modulo 2**64, evaluated with numpy on the column's UTF-8 bytes, so no
Python object is made for a single word. Which bytes separate words, and
whether A-Z count as a-z, is a property of the `WordHasher`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: ASCII white space: the space, and tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Text bytes hashed at a time; the temporary arrays take about thirty times this.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(10, int(n - 1).bit_length())
            steps = np.repeat(np.array([[self.base], [self.inverse]], np.uint64), size, axis=1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1)
        return self.up[:n], self.down[:n]


@dataclass
class Words:
    """Words of several texts in order: hashes, byte ranges, first word of each text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


class WordHasher:
    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = False, seed: int = 0):
        rng = np.random.default_rng([seed, 77])
        self.table = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        if fold_case:
            self.table[65:91] = self.table[97:123]
            self.is_word[65:91] = self.is_word[97:123]
        self.table[~self.is_word] = 0
        self.letters, self.runs = _Powers(_BASE), _Powers(0xC2B2AE3D27D4EB4F)

    def words(self, column: pa.Array) -> Words:
        """Hash the words of a string column; NULL counts as a text without words."""
        data, offsets = text_bytes(column)
        inside = self.is_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            to = max(at + 1, int(np.searchsorted(starts, low + SLICE_BYTES)))
            high = ends[to - 1]
            up, down = self.letters.upto(high - low)
            own = starts[at:to] - low
            hashes[at:to] = np.add.reduceat(self.table[data[low:high]] * up, own) * down[own]
            at = to
        return Words(data, mix64(hashes), starts, ends, np.searchsorted(starts, offsets))

    def windows(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words within one text, and their first words."""
        n = len(words.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        up, down = self.runs.upto(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up)])
        hashes = mix64((sums[size:] - sums[:-size]) * down[: n - size + 1] + np.uint64(size))
        last = np.repeat(words.first[1:], words.counts())[: n - size + 1]
        at = np.arange(n - size + 1)
        whole = at + size <= last
        return hashes[whole], at[whole]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts, without copying."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `most` bytes of text; long texts come alone."""
    lengths = np.diff(text_bytes(batch.column(column))[1])
    part = (np.cumsum(lengths) - lengths) // most if len(lengths) else lengths
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
    for low, high in zip(cuts, cuts[1:]):
        if high > low:
            yield batch.slice(low, high - low)
