"""Words and 64-bit hashes of whole text columns, computed over byte arrays.

Texts arrive as Arrow columns. Words are found and hashed for many rows at once,
in slices of about ``SLICE_BYTES``, so a task's memory follows the slice (or its
longest single text), not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

# Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Separators that also drop ASCII punctuation, for comparisons that ignore it.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash the byte spans ``[starts, ends)``, which are sorted and do not overlap.

    With ``lower``, A-Z hash as a-z.
    """
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        part = data[low : ends[stop - 1]]
        forward, backward = _powers(1 << max(SLICE_BYTES.bit_length() - 1, int(len(part)).bit_length()))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * forward[: len(part)], out=sums[1:])
        first, last = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mix((sums[last] - sums[first]) * backward[first] + (last - first).astype(np.uint64))
        at = stop
    return out


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; runs end where a row ends."""
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    first, last = bounds[filled], bounds[filled + 1] - 1
    opens[first] = inside[first]
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


@dataclass
class Texts:
    """A slice of a text column: rows ``first .. first + len(bounds) - 2`` and their bytes."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and ``at[i]:at[i + 1]`` for the words of row i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    at: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of about ``size`` bytes; a null reads as an empty text."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
            row = stop


def words_of(texts: Texts, separators: np.ndarray = WHITESPACE, lower: bool = False) -> Words:
    """Find and hash the words of a slice."""
    if not len(texts.data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(texts.rows + 1, dtype=np.int64))
    starts, ends = spans(~separators[texts.data], texts.bounds)
    return Words(starts, ends, span_hashes(texts.data, starts, ends, lower), np.searchsorted(starts, texts.bounds))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting, which is faster here than a hash table)."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive word hashes; fewer words give no window."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for k in range(1, n):
        total *= _BASE
        total += hashes[k : k + count]
    return mix(total)
