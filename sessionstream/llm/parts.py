"""Batches of texts in parts of bounded size, so that a task's memory follows neither batch nor row count."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 21
Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def in_parts(batches: Iterable[Batch], text: str = "text", size: int = PART_BYTES) -> Iterator[Batch]:
    """The rows of ``batches``, in order, cut so that no part holds over ``size`` bytes of text, or else one row.

    Batches are arrays of texts, or record batches with a column of that name. Null counts as no bytes.
    """
    for batch in batches:
        texts = batch.column(text) if isinstance(batch, pa.RecordBatch) else batch
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
