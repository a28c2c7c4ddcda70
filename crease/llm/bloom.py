"""A Bloom filter of 64-bit hashes, built by Spark tasks and broadcast to readers.

The filter is cut into segments; each task sets the bits of its own segments,
so no task and no shuffle ever holds a full copy per input partition.  Its size
follows the number of keys up to a fixed limit, beyond which only the rate of
false positives grows.  All bits of a key lie in one 64-byte line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.word_hashes import mix

SEGMENT_BITS = 1 << 20
LINE_BITS = 512
PROBES = 4
BITS_PER_KEY = 12


@dataclass
class BloomFilter:
    """``packed`` holds the bits, a whole number of segments."""

    packed: np.ndarray

    @classmethod
    def of(cls, parts: Iterable[np.ndarray], n_bits: int) -> BloomFilter:
        """A filter of ``n_bits`` over the keys in all ``parts``."""
        bits = np.zeros(n_bits, bool)
        for keys in parts:
            for place in _places(keys, n_bits):
                bits[place] = True
        return cls(np.packbits(bits, bitorder="little"))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key was added; a few keys that were not may pass too."""
        found = np.ones(len(keys), bool)
        for place in _places(keys, len(self.packed) * 8):
            found &= (self.packed[place >> 3] >> (place & 7).astype(np.uint8)) & 1 > 0
        return found


def _places(keys: np.ndarray, n_bits: int) -> Iterator[np.ndarray]:
    keys = mix(keys.astype(np.uint64, copy=False))
    line = ((keys >> np.uint64(32)) * np.uint64(n_bits // LINE_BITS)) >> np.uint64(32)
    start = (line * np.uint64(LINE_BITS)).astype(np.int64)
    keys = mix(keys)
    for probe in range(PROBES):
        yield start + ((keys >> np.uint64(9 * probe)) & np.uint64(LINE_BITS - 1)).astype(np.int64)


def build(keys: DataFrame, max_bytes: int) -> BloomFilter:
    """A filter over the only column of ``keys``, a table of 64-bit hashes that is cheap to read twice."""
    name = keys.columns[0]
    segments = min(keys.count() * BITS_PER_KEY // SEGMENT_BITS + 1, max(1, max_bytes * 8 // SEGMENT_BITS))
    n_bits = segments * SEGMENT_BITS

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            first = next(_places(hashes, n_bits))
            yield pa.RecordBatch.from_arrays(
                [pa.array((first // SEGMENT_BITS).astype(np.int32)), batch.column(0)], names=["segment", "key"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            order = np.argsort(numbers, kind="stable")
            numbers, hashes = numbers[order], hashes[order]
            cuts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(numbers)]):
                bits = own.setdefault(int(numbers[a]), np.zeros(SEGMENT_BITS, bool))
                for place in _places(hashes[a:b], n_bits):
                    bits[place % SEGMENT_BITS] = True
        for number, bits in own.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                names=["segment", "bits"])

    filled = (keys.where(F.col(name).isNotNull()).mapInArrow(locate, "segment int, key long")
              .repartition("segment").mapInArrow(fill, "segment int, bits binary").toArrow())
    packed = np.zeros(n_bits // 8, np.uint8)
    for number, bits in zip(filled["segment"].to_pylist(), filled["bits"].to_pylist()):
        at = number * (SEGMENT_BITS // 8)
        packed[at:at + len(bits)] = np.frombuffer(bits, np.uint8)
    return BloomFilter(packed)
