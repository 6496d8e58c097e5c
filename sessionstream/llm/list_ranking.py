"""Sums along linked lists whose elements are spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.config import checkpointed

CHUNK = 1 << 20


def _follow(ids: np.ndarray, following: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow all links inside a chunk (``ids`` sorted; -1 follows the last element).

    Gives each element the first one outside the chunk that its links lead to, the sums of the
    elements before that, and whether no other element of the chunk links to it.
    """
    at = np.minimum(np.searchsorted(ids, following), len(ids) - 1)
    ahead, onward = np.where(ids[at] == following, at, -1), following.copy()
    first = np.ones(len(ids), bool)
    first[ahead[ahead >= 0]] = False
    while len(going := np.flatnonzero(ahead >= 0)):
        to = ahead[going]
        sums[:, going] += sums[:, to]
        onward[going] = onward[to]
        ahead[going] = ahead[to]
    return onward, sums, first


def sums_to_end(links: DataFrame, values: list[str], chunk: int = CHUNK) -> DataFrame:
    """``id`` and, for each of ``values``, its sum over the element and all that follow it.

    ``links`` has ``id`` (0 or more, each once), ``next`` (null after a list's last element) and
    the values, all long. Lists of any number and length are ranked in three steps:

    1. Tasks take ranges of ids and follow the links within each ``chunk`` of them. So lists
       whose neighbours mostly have close ids become short ones, of the chunks' first elements.
    2. If those fit one chunk, a task follows their links too. Otherwise they jump: each one's link is
       replaced by its successor's, and the sums are added, which doubles the reach of every
       link. The number of rounds is the logarithm of the list's length.
    3. All other elements add what their chunk's way out has found.
    """
    schema = ", ".join(["id long", "next long", "first boolean", *(f"{v} long" for v in values)])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def followed(parts):
            columns = np.concatenate([np.stack([c.to_numpy() for c in p.columns]) for p in parts], axis=1)
            onward, sums, first = _follow(columns[0], columns[1], columns[2:].copy())
            ends = pa.array(onward, mask=onward < 0)
            return pa.RecordBatch.from_arrays([pa.array(columns[0]), ends, pa.array(first), *map(pa.array, sums)], names)

        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + len(batch)
            if rows >= chunk:
                yield followed(held)
                held, rows = [], 0
        if rows:
            yield followed(held)

    names = ["id", "next", "first", *values]
    ranged = links.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *values).repartitionByRange("id")
    elements = checkpointed(ranged.sortWithinPartitions("id").mapInArrow(follow, schema))

    added = [(F.col(v) + F.coalesce(F.col(f"next_{v}"), F.lit(0))).alias(v) for v in values]
    ranked = elements.where("first").select("id", "next", *values)
    if ranked.count() <= chunk:
        links_left = ranked.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *values)
        ranked = checkpointed(links_left.coalesce(1).sortWithinPartitions("id").mapInArrow(follow, schema).drop("first"))
    while not (open_ends := ranked.where("next IS NOT NULL")).isEmpty():
        successors = ranked.select(F.col("id").alias("next"), F.col("next").alias("after"), *[F.col(v).alias(f"next_{v}") for v in values])
        jumped = open_ends.join(successors, "next").select("id", F.col("after").alias("next"), *added)
        ranked = checkpointed(jumped.unionByName(ranked.where("next IS NULL")))
    found = ranked.select(F.col("id").alias("next"), *[F.col(v).alias(f"next_{v}") for v in values])
    return elements.join(found, "next", "left").select("id", *added)
