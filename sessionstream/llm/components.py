"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.config import checkpointed

CHUNK = 1 << 20  # links that a task looks at together


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as those given, each from the smallest id of its component."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    others = np.flatnonzero(root != np.arange(len(ids)))
    return ids[root[others]], ids[others]


def _contracted(links: DataFrame, chunk: int) -> DataFrame:
    """``links`` with every ``chunk`` of them replaced by stars."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars(parts):
            columns = [np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(2)]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _stars(*columns)], ["a", "b"])

        held, rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk):
                part = batch.slice(start, chunk)
                if rows + len(part) > chunk:
                    yield stars(held)
                    held, rows = [], 0
                held, rows = [*held, part], rows + len(part)
        if rows:
            yield stars(held)

    return links.mapInArrow(contract, "a long, b long")


def connected_components(links: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``); the component is its smallest id.

    Tasks first join what is linked within each ``chunk`` of links. If there are more chunks than one,
    links are redrawn in two alternating ways until nothing changes: every id hands its larger
    neighbours to the smallest id around it, then its smaller ones. That ends in stars around
    each component's smallest id, after a number of rounds that grows with the logarithm of the
    graph's size. A hub's neighbours are never gathered in one task: the smallest of them is an
    aggregate, which is joined back. Links of an id to itself, and null ids, are ignored.
    """
    state = None
    links = links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    chunks = -(-links.count() // chunk)
    links = checkpointed(_contracted(links.coalesce(max(1, chunks)), chunk))
    while chunks > 1:
        links = checkpointed(_towards_smallest(_towards_smallest(links, larger=True), larger=False))
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    members = links.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return members.union(links.select("a", "a")).distinct()


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each id's larger (or else smaller) neighbours to the smallest of all of them and the id."""
    around = links.select(F.col("b").alias("id"), F.col("a").alias("near"))
    if larger:
        around = around.union(links.select("a", "b"))
    smallest = around.groupBy("id").agg(F.min(F.least("id", "near")).alias("smallest"))
    moved = around.join(smallest, "id")
    if larger:
        return moved.where(F.col("near") > F.col("id")).select(F.col("smallest").alias("a"), F.col("near").alias("b")).distinct()
    handed = moved.select(F.col("smallest").alias("a"), F.col("near").alias("b")).union(smallest.select("smallest", "id"))
    return handed.where(F.col("a") != F.col("b")).distinct()
