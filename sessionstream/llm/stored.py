"""Tables that one run of an operator stores, reads several times and then drops."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sessionstream.config import work_folder


@contextmanager
def stored(df: DataFrame, key: str | None = None) -> Iterator[DataFrame]:
    """``df``, stored until the block ends, when its files go at once.

    With a ``key`` it has as many buckets as a shuffle has partitions. Joins on the key read them as
    they are, so the rows are shuffled once, however many joins follow. The table lives in a database
    of its own in the shared folder. What the block computes from it has to be stored before the
    block ends.
    """
    spark = df.sparkSession
    database = f"stored_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_folder(spark, 'stored')}'")
    try:
        if key:
            buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
        else:
            writer = df.write
        writer.saveAsTable(f"{database}.rows", format="parquet")
        yield spark.table(f"{database}.rows")
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
