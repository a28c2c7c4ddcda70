"""Hash all words of a batch of texts at once.

Python tasks that need words as numbers would spend most of their time in
loops over tokens.  Here the UTF-8 bytes of many texts form one array, and the
hashes of all their words come from running sums over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240101))
# A random odd base and its inverse modulo 2**64, and a random value per byte; A-Z share
# the values of a-z, which folds their case.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of the texts ``first`` .. ``first + len(bounds) - 2`` of a batch.

    Text i of the chunk owns ``hashes[bounds[i]:bounds[i + 1]]``; ``starts`` and
    ``ends`` are the words' places in ``data``, the bytes of the chunk.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def texts(self) -> np.ndarray:
        """For every word, the index of its text within the chunk."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _words(first: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=running[1:])
    sums = (running[ends] - running[starts]) * _power(_INVERSE, len(data))[starts]
    return Words(first, np.searchsorted(starts, offsets), mix(sums), starts, ends, data)


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the offsets of a string or binary column; NULL is empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def hashed_words(column: pa.Array) -> Iterator[Words]:
    """The words of a column of texts, chunk by chunk, with A-Z folded to a-z."""
    data, offsets = binary_parts(column)
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        yield _words(first, part, offsets[first:last + 1] - offsets[first])


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the text of each run."""
    texts = words.texts()
    n = max(0, len(words.hashes) - width + 1)
    whole = texts[:n] == texts[width - 1:width - 1 + n]
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + words.hashes[k:k + n] * np.uint64(2 * k + 3))
    return out[whole], texts[:n][whole]
