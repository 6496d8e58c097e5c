"""Exact deduplication of texts, combined in steps so that no group of copies meets in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.llm.columns import lower_ascii, text_of

LARGE_GROUPS = 1000


def copy_groups(df: DataFrame, text: str = "text", doc_id: str = "doc_id", salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``content``, ``keep_id``, ``group_size``.

    Texts are compared in full at every step; the digest only says where they meet:

    1. each task combines the copies that it has read itself,
    2. what is left of a text meets in up to ``salts`` groups, by the task that read it,
    3. the groups' winners are combined into one.

    So a text that makes up a third of all rows sends one row per task and then one per salt.
    """
    content = lower_ascii(text_of(text))
    read = df.select(F.col(doc_id).alias("doc_id"), content.alias("content"))
    salted = (
        read.withColumn("text_sha256", F.sha2("content", 256))
        .groupBy("text_sha256", (F.spark_partition_id() % salts).alias("salt"), "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return salted.groupBy("text_sha256", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def one_text_per_digest(groups: DataFrame) -> DataFrame:
    """The groups without their texts, each digest once.

    From here on a digest stands for its text. That is right only if no two texts share
    one, which is checked: the job fails if they do.
    """
    checked = F.when(F.count(F.lit(1)) == 1, F.max("group_size")).otherwise(
        F.raise_error(F.concat(F.lit("different texts share the digest "), F.max("text_sha256"))).cast("long")
    )
    return groups.groupBy("text_sha256").agg(F.max("keep_id").alias("keep_id"), checked.alias("group_size"))


def mark_copies(df: DataFrame, text: str = "text", doc_id: str = "doc_id", salts: int = 16) -> DataFrame:
    """Say for every row of ``df`` which row stays for its text.

    Texts are equal when they are identical after lower-casing A to Z. Of equal texts the
    row with the largest id stays. Adds ``text_sha256`` (of the normalised text),
    ``keep_id``, ``group_size`` and ``kept``. A null text counts as empty. A null id is
    smaller than any other. Rows that repeat both id and text are kept or dropped together.
    """
    groups = checkpointed(one_text_per_digest(copy_groups(df, text, doc_id, salts)))
    added = ("text_sha256", "keep_id", "group_size", "kept")
    others = [c for c in df.columns if c not in added]
    rows = df.select(*others, F.sha2(lower_ascii(text_of(text)), 256).alias("text_sha256"))

    # Fewer than LARGE_GROUPS groups can each hold more than that part of all rows. They go to
    # where the rows are read, so that their rows don't meet under one key. In the other join
    # those rows have keys that match nothing and spread them.
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = groups.where(F.col("group_size") * LARGE_GROUPS > total).select(
        F.col("text_sha256").alias("_large"), F.col("keep_id").alias("_large_keep"), F.col("group_size").alias("_large_size")
    )
    key = F.when(F.col("_large").isNull(), F.col("text_sha256")).otherwise(F.xxhash64(doc_id).cast("string"))
    return (
        rows.join(F.broadcast(large), F.col("text_sha256") == F.col("_large"), "left")
        .withColumn("_key", key)
        .join(groups.withColumnRenamed("text_sha256", "_key"), "_key", "left")
        .withColumn("keep_id", F.when(F.col("_large").isNull(), F.col("keep_id")).otherwise(F.col("_large_keep")))
        .withColumn("group_size", F.coalesce("_large_size", "group_size"))
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id")))
        .select(*others, *added)
    )
