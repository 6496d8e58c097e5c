"""Places in an order, and lookups, that hold when one key has a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionstream.config import checkpointed

HOT_KEYS = 1000


def in_blocks(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``_block``: blocks of about equal size that follow each other in the given order.

    The result is stored, so that blocks stay the same for all that reads them.
    """
    return checkpointed(rows.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()))


def numbered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 1, within the rows of their ``key``, and ``places``, how many those are.

    Nulls come first; rows without a key are left out. A place is the row's place in its block plus the key's rows in earlier
    blocks, so a key with a third of all rows is spread over many tasks.
    """
    blocked = in_blocks(rows, key, *order)
    of_key = Window.partitionBy(key)
    before = of_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocked.groupBy(key, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(key, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(of_key).alias("places"))
    )
    within = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order))
    return (
        blocked.withColumn("place", within)
        .join(blocks, [key, "_block"])
        .select(*rows.columns, (F.col("place") + F.col("_start")).alias("place"), "places")
    )


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has each key once; nulls where it has none.

    Fewer than HOT_KEYS keys can each have more than that part of the rows. What the table says
    of them is sent to where the rows are, so their rows never meet in one task. ``rows`` is
    read three times and should be stored. Keys must not be null.
    """
    counts = rows.groupBy(*keys).count()
    least = rows.count() / HOT_KEYS
    hot = checkpointed(counts.where(F.col("count") > least).select(*keys).join(table, keys, "left"))
    others = rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(table, keys, "left")
    return rows.join(F.broadcast(hot), keys).unionByName(others)
