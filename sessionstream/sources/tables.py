"""Bounded and unbounded readers with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionstream.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the job (``<dir>/<name>.parquet``) with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer partitions than the session has cores.

    Parsing JSON is CPU bound; a single large file read as one split would
    parse on one core. On a cluster reading many files the scan already has
    enough partitions and this returns the frame unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_message_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    schema=MESSAGE_SCHEMA,
) -> DataFrame:
    """Read the message feed as an unbounded stream of ``(message_id, publish_time, ts, value)``.

    The source is a folder that receives Parquet files; with ``files_per_batch``
    set, each micro-batch takes that many new files, oldest first. Nothing is
    filtered, trimmed or decoded here.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Read any folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)
