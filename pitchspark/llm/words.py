"""Words of whole Arrow text columns, found and hashed with numpy.

A column is worked through in blocks of about ``BLOCK_BYTES``, so the arrays
stay small however many rows a batch holds.  One document is never divided: a
single very long text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# What separates words: space, tab, newline, vertical tab, form feed, carriage
# return.  No UTF-8 sequence contains these bytes.  In a table of kinds, 0 is a
# separator, and a word is a run of bytes of one other kind.
WORD_KINDS = (~np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class TextBlock:
    """Consecutive rows of a text column as one run of UTF-8 bytes."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray  # rows + 1 offsets into data

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row] : self.bounds[row + 1]].tobytes()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's blocks in row order; a null counts as an empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def word_spans(block: TextBlock, kinds: np.ndarray = WORD_KINDS):
    """(starts, ends, bounds): byte spans of the words, and rows + 1 offsets into them."""
    kind = kinds[block.data]
    change = np.ones(len(kind) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[block.bounds] = True
    starts = np.flatnonzero(change[:-1] & (kind != 0))
    ends = np.flatnonzero(change[1:] & (kind != 0)) + 1
    return starts, ends, np.searchsorted(starts, block.bounds)


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    if n:
        p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int):
    if len(_TABLES.get("up", ())) < n:
        size = max(n, 1 << 20)
        _TABLES["up"] = _powers(_BASE, size)
        _TABLES["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _TABLES["up"], _TABLES["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, equal for equal spans.

    A polynomial over prefix sums modulo 2**64, so overlapping spans cost no
    more than disjoint ones.
    """
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_VALUES[block.data], starts, ends)


def word_checks(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A second hash of each word, of another kind than ``word_hashes``.

    Each byte is multiplied by a random number for its place in the word, so
    texts made to collide in a polynomial differ here.
    """
    lengths = ends - starts
    factors = mix(np.arange(1, int(lengths.max(initial=0)) + 1, dtype=np.uint64))
    sums = np.zeros(len(block.data) + 1, np.uint64)
    if len(starts):
        word_start = np.zeros(len(block.data), np.int64)
        word_start[starts] = starts
        place = np.arange(len(word_start)) - np.maximum.accumulate(word_start)
        # Separators after a word are never summed, so their factor doesn't matter.
        np.cumsum(_BYTE_VALUES[block.data] * factors[np.minimum(place, len(factors) - 1)], out=sums[1:])
    return mix(sums[ends] - sums[starts] + lengths.astype(np.uint64))
