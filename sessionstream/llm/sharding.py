"""Weighted rendezvous sharding: each record goes to the shard that scores highest for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that ``key`` belongs to, from 0 to ``len(weights) - 1``.

    Every shard draws a pseudo-random number ``u`` in (0, 1) from the key and its own
    number, and the smallest ``-ln(u) / weight`` wins. A shard's share of the keys is
    its share of the weights. Appending a shard moves only the keys that it wins;
    changing one weight moves only keys to or from that shard. A shard of weight 0
    gets nothing. Null keys all count as one key.
    """
    if not any(weight > 0 for weight in weights) or any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative, and one must be positive")
    costs = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
            costs.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*costs))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], blocks: int = 4096) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Records of a shard are numbered within blocks of keys, and a block starts where the
    one before it ended. So no task sorts a whole shard; the table of block sizes has at
    most ``len(weights) * blocks`` rows, which bounds what is broadcast. Records with equal
    keys fall into one block; null keys are one key. Places depend only on the keys (and on
    the other columns' hash where keys repeat), not on the order or partitioning of ``df``.
    """
    placed = df.withColumn("shard", shard_of(F.col(key), weights)).withColumn(
        "_block", F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks)).cast("int")
    )
    sizes = placed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(F.col(key))
    return (
        placed.withColumn("_place", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "_block"])
        .withColumn("slot", F.col("_start") + F.col("_place") - F.lit(1))
        .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
    )
