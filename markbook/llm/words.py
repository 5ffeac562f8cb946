"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than blank and the control characters 9 to 13;
A-Z count as a-z. Every word gets a 64-bit hash, computed for a whole slice of
documents at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and each text's bounds in them."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of documents of about ``size`` bytes of text; a longer document stands alone."""
    _, bounds = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


@dataclass
class Words:
    """The words of a slice of documents, in order."""

    hashes: np.ndarray   # uint64, one for each word
    bounds: np.ndarray   # document i has the words bounds[i] to bounds[i + 1]
    starts: np.ndarray   # first byte of each word in data
    stops: np.ndarray    # byte after each word
    data: np.ndarray     # the texts' bytes


def run_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:stop]``, the same wherever the run stands."""
    power, inverse = _power_tables(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * power[:len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def words_of(column: pa.Array, breaks: np.ndarray = _WHITE) -> Words:
    """Find and hash every word of a text column without nulls; ``breaks`` marks the bytes between words."""
    data, bounds = text_bytes(column)
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(column) + 1, dtype=np.int64), none, none, data)
    solid = ~breaks[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < n)]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(run_hashes(_BYTE_CODES[data], starts, stops), np.searchsorted(starts, bounds), starts, stops, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and their bounds by document.

    A document with fewer words has its whole sequence as one shingle; one
    without words has none.
    """
    counts = np.diff(words.bounds)
    rows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(rows)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], rows)
    width = np.repeat(np.minimum(counts, size), rows)
    out = np.zeros(bounds[-1], dtype=np.uint64)
    for k in range(size):
        held = width > k
        if held.all():
            out = mix(out * np.uint64(_BASE) + words.hashes[at + k])
        else:
            out[held] = mix(out[held] * np.uint64(_BASE) + words.hashes[at[held] + k])
    return out, bounds
