"""Whole-batch text helpers: Arrow string columns as byte arrays, cut into
words and hashed with array operations instead of a Python loop per word.

Words are runs of bytes other than ASCII white space. A word's hash is a
polynomial over its bytes modulo 2**64, so all words of a batch are hashed from
one running sum."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Every ASCII byte that is neither a letter nor a digit.
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
PLAIN = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = PLAIN.copy()
FOLDED[ord("A"):ord("Z") + 1] = PLAIN[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, 1 << 16), base % 2**64, np.uint64)
        table[0] = 1
        _powers[base] = have = np.cumprod(table)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (a finalising hash step)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row starts (n + 1 offsets).
    Null rows are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = 1 << 20, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of text and at most
    `rows` rows; a row of more than `size` bytes comes alone. The arrays made
    from a slice then stay small whatever the batch size is."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size + np.arange(len(lengths)) // rows
        cuts = np.flatnonzero((np.diff(part) > 0) | (lengths[:-1] > size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of a batch: byte range, row number and hash of each."""
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
          breaks: np.ndarray = SPACE) -> Words:
    """Cut every row into words, at the bytes that `breaks` marks. With
    fold_case, A-Z hash as a-z."""
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~breaks[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    end = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(start, end, row, range_hashes(data, start, end, FOLDED if fold_case else PLAIN))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                 weights: np.ndarray = PLAIN) -> np.ndarray:
    """A 64-bit hash of data[start:end] for every pair, equal for equal bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(weights[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(pow(_BASE, -1, 2**64), len(data) + 1)[start])
