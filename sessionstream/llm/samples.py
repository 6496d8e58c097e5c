"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionstream.config import checkpointed
from sessionstream.llm.columns import text_of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, the same ones in every run.

    The labels are picked by the hash of their ``doc_id``, and only the picked ones, at most
    ``rows``, are sent to where the documents are read. Labels other than 0 and 1, and
    those that have no document, are left out. The result is stored, since training reads it more than once.
    """
    picked = (
        labels.where(F.col(label).cast("int").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", text_of("text").alias("text"))
    return checkpointed(texts.join(F.broadcast(picked), "doc_id").select("text", "label"))
