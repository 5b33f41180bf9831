"""Hashing the words, lines and n-grams of whole Arrow text columns in numpy.

A column's UTF-8 bytes are handled as one array, so no Python object is made
per word. Batches are cut into slices of a few megabytes (a longer text is a
slice of its own), which bounds a task's memory. White space means the ASCII
characters space and \\t to \\r; no other character splits words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE = (_BASE & ~7) | 5  # 5 modulo 8: powers repeat only after 2**62 steps
_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2**64."""
    return _powers(max(16, int(n).bit_length()))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    up, _ = powers(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end) of a sequence, equal for equal runs anywhere."""
    _, down = powers(len(sums))
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + length * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Slice:
    """Some consecutive rows of a batch: their bytes and where each row begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: For each row the index of its first word, and at the end the number of words.
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array, limit: int = SLICE_BYTES, most_rows: int = 1 << 30) -> Iterator[Slice]:
    """Cut a text column into slices; a null text counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][:len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + most_rows, len(column))
        yield Slice(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def rewritten(column: pa.Array, change: pa.Array, rewrite: Callable[[str, Any], str]) -> pa.Array:
    """A text column in which ``rewrite`` changed the rows with a value in ``change``.

    The other texts stay as they are in Arrow's memory, and few are Python strings at a time.
    """
    rows = np.flatnonzero(change.is_valid().to_numpy(zero_copy_only=False))
    if not len(rows):
        return column
    texts = (rewrite(column[r].as_py(), change[r].as_py()) for r in rows.tolist())
    mask = np.zeros(len(column), dtype=bool)
    mask[rows] = True
    return pc.replace_with_mask(column, pa.array(mask), pa.array(texts, column.type))


def edges(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, which never cross ``bounds``."""
    n = len(inside)
    start, end = np.zeros(n + 1, dtype=bool), np.zeros(n + 1, dtype=bool)
    start[1:n] = inside[1:] & ~inside[:-1]
    end[1:n] = ~inside[1:] & inside[:-1]
    padded = np.concatenate(([False], inside, [False]))
    start[bounds] = padded[bounds + 1]
    end[bounds] = padded[bounds]
    return np.flatnonzero(start), np.flatnonzero(end)


def words(part: Slice, table: np.ndarray | None = None) -> Words:
    """The words of a slice; ``table`` maps bytes before hashing (LOWER folds A-Z)."""
    starts, ends = edges(~IS_SPACE[part.data], part.bounds)
    values = BYTE_VALUES if table is None else BYTE_VALUES[table]
    hashes = run_hashes(prefix_sums(values[part.data]), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, part.bounds))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows of each row, and each window's first word."""
    total = len(found.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(found.bounds[1:], np.diff(found.bounds)) - np.arange(total)
    first = np.flatnonzero(left >= n)
    return run_hashes(prefix_sums(found.hashes), first, first + n), first


def signed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return h.view(np.int64)
