"""Numeric tables of fixed size that tasks fill in parallel and Spark adds up."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16
TABLE_SCHEMA = "slice int, numbers binary"


def table_rows(table: np.ndarray) -> pa.RecordBatch:
    """A task's own table (one-dimensional, int64) as rows for ``summed_table``, without empty slices."""
    starts = range(0, len(table), SLICE)
    found = [(i, table[start : start + SLICE]) for i, start in enumerate(starts) if table[start : start + SLICE].any()]
    return _rows([i for i, _ in found], [part for _, part in found])


def _rows(slices: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
    packed = [zlib.compress(part.astype(np.int64).tobytes(), 1) for part in parts]
    return pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()), pa.array(packed, pa.binary())], ["slice", "numbers"])


def _unpacked(numbers: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(numbers), np.int64)


def summed_table(rows: DataFrame, length: int) -> np.ndarray:
    """The sum of all tasks' tables, element by element.

    Each slice is added up by one task, which holds one slice at a time. The driver gets
    ``length`` numbers, whatever the number of tasks and documents.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        for batch in batches:
            for i, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if i != at:
                    if at is not None:
                        yield _rows([at], [total])
                    at, total = i, _unpacked(numbers).copy()
                else:
                    total += _unpacked(numbers)
        if at is not None:
            yield _rows([at], [total])

    table = np.zeros(length, np.int64)
    slices = -(-length // SLICE)
    for row in rows.repartition(slices, "slice").sortWithinPartitions("slice").mapInArrow(add, TABLE_SCHEMA).collect():
        part = _unpacked(bytes(row["numbers"]))
        table[row["slice"] * SLICE : row["slice"] * SLICE + len(part)] = part
    return table
