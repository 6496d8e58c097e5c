"""Bloom filters of what a corpus holds at least twice, built by tasks and small enough to broadcast."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64
KEYS_SCHEMA = "slice int, keys binary"


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Hashes one to one, but evenly over all numbers: callers send chosen ones, such as the smallest of many."""
    spread = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return spread ^ (spread >> np.uint64(32))


def packed_keys(hashes: np.ndarray) -> pa.RecordBatch:
    """Hashes (uint64) that one task met, packed by slice of the filter for ``seen_twice``.

    A hash that occurs more than once is sent twice, which is all that matters.
    """
    keys, counts = np.unique(_spread(hashes), return_counts=True)
    keys = np.repeat(keys, np.minimum(counts, 2))
    ends = np.searchsorted(keys >> np.uint64(58), np.arange(SLICES + 1))
    found = [(i, keys[ends[i] : ends[i + 1]].tobytes()) for i in range(SLICES) if ends[i] < ends[i + 1]]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in found], pa.int32()), pa.array([k for _, k in found], pa.binary())], ["slice", "keys"]
    )


def _places(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Three bit positions within a slice of ``bits`` bits, a power of two."""
    step = (hashes >> np.uint64(31)) | np.uint64(1)
    last = np.uint64(bits - 1)
    return [(hashes + np.uint64(i) * step) & last for i in range(3)]


class HashFilter:
    """Says which hashes were seen twice; now and then also one that was not, never the other way."""

    def __init__(self, slices: Iterable[tuple[int, bytes]], size: int):
        self.slice_bits = size // SLICES
        self.bits = np.zeros(size // 8, np.uint8)
        for i, packed in slices:
            start = i * self.slice_bits // 8
            self.bits[start : start + self.slice_bits // 8] = np.frombuffer(zlib.decompress(packed), np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes the filter lets through."""
        hashes = _spread(hashes)
        start = (hashes >> np.uint64(58)) * np.uint64(self.slice_bits)
        held = np.ones(len(hashes), bool)
        for place in _places(hashes, self.slice_bits):
            place += start
            held &= (self.bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
        return held


def seen_twice(keys: DataFrame, size: int) -> HashFilter:
    """The filter of hashes that ``keys`` (rows of ``packed_keys``) hold at least twice.

    Two filters grow side by side: one of hashes seen once, and one of hashes that the first
    already held when they came again. Only the second is kept. Both are cut into slices by
    hash, so that each is filled by one task, which holds one slice at a time.

    ``size`` is the number of bits, a power of two, and the bound on what the driver gets and
    sends: ``size / 8`` bytes, whatever the corpus. About 10 bits per distinct hash keep wrong
    answers near 2 in 100; more hashes make more of them, which costs time and never a result,
    because callers check exactly what the filter lets through.
    """
    if size & (size - 1) or size < SLICES * 8:
        raise ValueError(f"size must be a power of two and at least {SLICES * 8}")
    slice_bits = size // SLICES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(i, twice):
            bits = zlib.compress(np.packbits(twice).tobytes(), 1)
            return pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([bits], pa.binary())], ["slice", "keys"])

        at = None
        for batch in batches:
            for i, keys in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i != at:
                    if at is not None:
                        yield packed(at, twice)
                    at, once, twice = i, np.zeros(slice_bits, bool), np.zeros(slice_bits, bool)
                hashes, counts = np.unique(np.frombuffer(keys.as_buffer(), np.uint64), return_counts=True)
                places = _places(hashes, slice_bits)
                again = (once[places[0]] & once[places[1]] & once[places[2]]) | (counts > 1)
                for place in places:
                    twice[place[again]] = True
                    once[place] = True
        if at is not None:
            yield packed(at, twice)

    rows = keys.repartition(SLICES, "slice").sortWithinPartitions("slice").mapInArrow(fill, KEYS_SCHEMA).collect()
    return HashFilter(((row["slice"], bytes(row["keys"])) for row in rows), size)
