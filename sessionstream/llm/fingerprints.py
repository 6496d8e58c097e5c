"""Winnowed fingerprints of documents, and how alike two of them are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 16  # characters per k-gram, a power of two
WINDOW = 32  # k-grams per window


def gram_hashes(text: str) -> np.ndarray:
    """32-bit hashes of all k-grams of a text, rolled up from those of half the length.

    A text shorter than a k-gram counts as one k-gram.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points = np.pad(points + np.uint64(1), (0, max(0, GRAM - len(points)) if len(points) else 0))
    base, width = 0x9E3779B97F4A7C15, 1
    while width < GRAM and len(points):
        points = points[:-width] * np.uint64(pow(base, width, 1 << 64)) + points[width:]
        width *= 2
    points = (points ^ (points >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return points >> np.uint64(32)


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes chosen to stand for a text, and the character positions where their k-grams begin.

    In every window of consecutive k-grams the smallest hash is chosen, of equal ones the
    rightmost; windows that choose the same k-gram give it once. So two texts that share
    ``GRAM + WINDOW - 1`` characters in a row share a chosen hash, and its positions say where.
    A text with fewer k-grams than a window is one window. An empty text has no hashes.
    """
    hashes = gram_hashes(text)
    if not len(hashes):
        return hashes, hashes
    last = np.uint64(0xFFFFFFFF)
    lowest = hashes << np.uint64(32) | (last - np.arange(len(hashes), dtype=np.uint64))
    window, width = min(WINDOW, len(hashes)), 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < window:
        lowest = np.minimum(lowest[: len(lowest) - window + width], lowest[window - width :])
    chosen = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    return chosen >> np.uint64(32), last - (chosen & last)


def fingerprint(text: Column) -> Column:
    """A struct with ``hashes``, 8 hexadecimal digits for each chosen k-gram, and their ``positions``.

    Equal texts have equal fingerprints. A null text counts as empty: no hashes, no positions.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [winnow(t or "") for t in texts.to_pylist()]
        hashes = pa.array([h.astype(">u4").tobytes().hex() for h, _ in found], pa.string())
        ends = np.cumsum([0, *(len(p) for _, p in found)])
        positions = np.concatenate([np.zeros(0, np.uint64), *(p for _, p in found)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [hashes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(positions))], ["hashes", "positions"]
        )

    return F.arrow_udf(fingerprints, "hashes string, positions array<int>")(text)


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1, the share of two fingerprints' distinct hashes that both have (twice the common ones by the sum).

    Equal fingerprints give 1, also empty ones; null counts as empty.
    """

    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(lefts.to_pylist(), rights.to_pylist(), strict=True):
            if (a or "") == (b or ""):
                out.append(1.0)
                continue
            one, other = (np.unique(np.frombuffer(bytes.fromhex(x or ""), ">u4")) for x in (a, b))
            out.append(2 * len(np.intersect1d(one, other, assume_unique=True)) / (len(one) + len(other)))
        return pa.array(out, pa.float64())

    return F.arrow_udf(compare, "double")(left, right)
